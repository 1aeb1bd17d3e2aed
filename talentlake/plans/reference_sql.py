"""Reference SQL of the reports, in plain relational form.

Each ``sql/<report>.sql`` states what a report returns as one SQL query over
the RAW tables registered as views under their names (written for DuckDB).
They are written as the literal joins, not in the pre-aggregated form the
Spark jobs use, so comparing the two checks the rewrite.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of one report."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
