"""Reference SQL that defines each job's expected output. It is not optimised for scale.

The queries live in a `sql` directory next to the jobs, one file per job, in the DuckDB dialect.
They document the business rules, and the tests compare each job with its reference query. A query
may select from the source tables and reference other queries by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """List the jobs and intermediate tables that have a reference query."""
    return list(_read_sql_files())


def build_query(name: str) -> str:
    """Build the named query over source tables only, including its dependencies as CTEs."""
    queries = _read_sql_files()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        deps[current] = [ref for ref in table_refs if ref in queries]
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = [
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
