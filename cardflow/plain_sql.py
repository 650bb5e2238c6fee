"""Reference SQL implementations of the named queries, in DuckDB's dialect.

Each package stores them as `sql/<query>.sql`. They are written for clarity, not for scale, and are
used to cross-check the Spark jobs. They read the tables of a data directory by name, as well as
the relations defined in `sources/sql`.
"""

import re
from importlib import resources

# In dependency order: each relation may reference the ones before it.
SHARED_RELATIONS = (
    "history",
    "reported",
    "standard_reports",
    "user_flags",
    "feed",
    "csv_rows",
    "reply_rates",
    "board_rows",
    "resolved_rates",
)


def build_statement(package: str, query_name: str) -> str:
    """Build the SQL, with its shared CTEs, for a query in a package such as 'cardflow.reports'."""
    body = _text(package, query_name)
    ctes: list[str] = []
    for relation in reversed(SHARED_RELATIONS):
        if re.search(rf"\b(?:FROM|JOIN) {relation}\b", " ".join([body, *ctes])):
            ctes.insert(0, f"{relation} AS (\n{_text('cardflow.sources', relation)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def list_sql_queries(package: str) -> list[str]:
    """Return the names of the package's queries that have a SQL file."""
    sql_dir = resources.files(package) / "sql"
    return sorted(path.name.removesuffix(".sql") for path in sql_dir.iterdir())


def _text(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
