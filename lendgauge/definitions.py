"""Reference SQL definitions of the results, in the DuckDB dialect.

The `sql` directories next to the reports, jobs and streams contain one file per result that can be expressed in SQL.
The queries are written for clarity and run on a single machine, and the tests compare Spark's results against them.
A query references input tables and other definitions by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_texts())


def _resolve_dependencies(name: str) -> list[str]:
    references = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_texts()[name])
        if table in _texts()
    ]
    return [
        *(
            dependency
            for table in references
            for dependency in _resolve_dependencies(table)
        ),
        name,
    ]


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes the named result from views of the input tables."""
    ctes = (
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
