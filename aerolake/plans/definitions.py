"""Load the reference SQL definitions that accompany the queries.

The definitions target DuckDB and favour simplicity over scalability. A file may start with the directive
``-- uses: a, b`` to reference the results of ``a.sql`` and ``b.sql`` as tables.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
USES_DIRECTIVE = "-- uses:"


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file in the package or ``extra_dirs``."""
    return {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def load_definition(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` from the package or ``extra_dirs`` as one statement, with its dependencies as CTEs."""
    files = find_definition_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = files[table].read_text(encoding="utf-8")
        header = sql.partition("\n")[0]
        if header.startswith(USES_DIRECTIVE):
            for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(table, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
