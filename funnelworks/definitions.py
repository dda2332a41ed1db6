"""Reference SQL definitions of job results.

Each job with an exactly defined result has a `.sql` file of the same name next to its code. The file holds the
simplest DuckDB query that produces the result from the source tables, and the tests compare the job's output
against it. A line such as `-- uses: ladder, states` declares other `.sql` files that the query reads as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a job has a reference SQL definition."""
    return name in _files()


def definition(name: str) -> str:
    """Build a self-contained reference query for a job, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
