"""Reference implementations of the jobs in plain DuckDB SQL.

Queries are stored in the ``sql`` folders next to the jobs and are named after them. They favor
clarity and correctness over speed, and the tests validate the Spark jobs against them. Each query
reads the input tables by name and lists the queries it depends on in its ``-- uses:`` line.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> set[str]:
    """Return the names of the jobs that have a reference query."""
    return {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}


def build_sql_query(name: str) -> str:
    """Build a self-contained query that includes all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = PACKAGE_DIR.glob(f"*/sql/**/{cte_name}.sql")
        sql = path.read_text()
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
