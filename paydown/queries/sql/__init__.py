"""Reference DuckDB SQL for each exact report, used by the tests to validate the Spark results.

Each file is one ``SELECT`` over the input tables. A ``-- uses: a, b`` line declares its
dependencies: the other files that it references as tables.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_query(name: str, folder: Path = _SQL_FOLDER) -> str:
    """Load a query with its dependencies inlined as CTEs, searching `folder`, then this package."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            path = folder / f"{cte_name}.sql"
            sql = (path if path.exists() else _SQL_FOLDER / path.name).read_text(
                encoding="utf-8"
            )
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
