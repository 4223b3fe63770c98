"""Reference DuckDB SQL for each job's output under the default settings.

The queries ignore scalability and share no code with the jobs, so they serve as an independent check. Each
lives in a `sql` directory next to its job and may select from the input tables and from other queries.
`${name}` inlines another query in full, so that it can run against substitutes for the input tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_statements()


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql_statements()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+)\}", lambda match: build_sql(match[1]), query)


def _resolve_dependencies(name: str) -> list[str]:
    sources = filter(
        has_sql, re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
    )
    return [*(dep for source in sources for dep in _resolve_dependencies(source)), name]
