"""Reference implementations of the named queries in DuckDB SQL, over views named after the input tables.

The statements are written for clarity rather than speed, and the tests compare the Spark jobs against them. The
files in ``shared`` define CTEs that other statements reference by name.
"""

import re
from importlib.resources import files

# In dependency order: each CTE may reference those listed before it.
_SHARED_CTES = (
    "all_rows",
    "clean_rows",
    "feed_rows",
    "dated_rows",
    "current_postings",
    "stored_rows",
    "stored_winners",
    "master_fields",
    "master_rows",
    "upsert_cells",
    "dataset_cells",
    "backfill_rows",
    "master_cells",
    "roles",
    "salaries",
    "experiences",
    "work_modes",
    "countries",
    "stop_words",
)


def _read(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named query, including the shared CTEs it depends on."""
    query = f"SELECT * FROM (\n{_read(name)})"
    ctes = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"(FROM|JOIN) {cte_name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{cte_name} AS (\n{_read(f'shared/{cte_name}')})")
    return "WITH " + ",\n".join(ctes) + "\n" + query if ctes else query
