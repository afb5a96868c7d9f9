"""DuckDB statements of what the jobs compute, used to test them.

``layers.sql`` states the bronze tables and silver items with flat SQL over
the landed feed tables (``receipt_docs``, ``user_docs``, ``brand_docs``);
each ``<job>.sql`` file is the final query of one job over those layers.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The full DuckDB statement of one job."""
    layers = (HERE / "layers.sql").read_text()
    final = (HERE / f"{name}.sql").read_text()
    return f"WITH {_strip_comments(layers)}\n{final}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def oracle_statements() -> dict[str, str]:
    """Every job that has a statement, by name."""
    return {p.stem: statement(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != "layers"}
