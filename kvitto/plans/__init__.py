"""Jobs built from the operators: bronze ingest, silver items, analyses,
quality checks, profiles, history, transfer, incremental refresh and models."""
