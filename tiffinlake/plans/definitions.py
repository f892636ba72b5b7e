"""Load the reference SQL definitions stored alongside the jobs.

Each `<name>.sql` defines a result in DuckDB SQL, written for clarity rather than scale. It references the raw
feeds by name and declares any dependencies on other definitions with `-- uses: a, b` directives.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Model-based and approximate results do not."""
    return name in _files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for `name`, including its dependencies as common table expressions."""
    files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
