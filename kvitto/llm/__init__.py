"""Preparation of language-model training text: filtering, deduplication,
formatting and tokenizing of document tables."""
