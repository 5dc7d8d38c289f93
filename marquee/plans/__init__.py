"""Query plans over the catalog tables; each query takes ``(spark, folder)``."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def with_feed_rows(statement: str) -> str:
    """Put the table expressions up to ``ing``, the valid rows of the feed, in the place of ``{ingested_feed}``."""
    return statement.replace("{ingested_feed}", (_HERE / "sql" / "ingested_feed.inc").read_text().strip())


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the plans that states what ``name`` returns."""
    return with_feed_rows((_HERE / "sql" / f"{name}.sql").read_text())
