"""DuckDB reference SQL that the tests use to compute expected query results.

`sql/<query>.sql` is one SELECT over views named after the input tables. It may also reference the CTEs
in `sql/shared/`. The SQL is deliberately naive, with whole-stock windows, range joins and decimal
arithmetic, so that it shares no technique with the Spark plans.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL as one self-contained statement."""
    return with_shared_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs that a SELECT references, directly or transitively."""
    remaining_ctes = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in (_SQL_DIR / "shared").iterdir()
    }
    ctes = []

    def add_referenced_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if cte_sql := remaining_ctes.pop(token, None):
                add_referenced_ctes(cte_sql)
                ctes.append(f"{token} AS (\n{cte_sql})")

    add_referenced_ctes(select_sql)
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{select_sql})"
        if ctes
        else select_sql
    )
