"""Independent DuckDB reference queries that the tests compare job results against.

Each ``.sql`` file is stored next to its job and named after the result it computes. It can reference the
input tables and the results of other files by name. A file that reads the placeholder table ``argument``
is a macro that works on any table, invoked as ``FROM macro(table)``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every file, keyed by name, with macro calls expanded."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def expand_macro(call: re.Match) -> str:
        macro, table = call.groups()
        return (
            f"FROM (\n{sql_by_name[macro].replace('FROM argument', f'FROM {table}')}\n)"
            if macro in sql_by_name
            else call[0]
        )

    return {
        name: re.sub(r"FROM (\w+)\((\w+)\)", expand_macro, sql)
        for name, sql in sql_by_name.items()
    }


def expected_sql(name: str) -> str:
    """Build a self-contained query for the named result over the input tables, with dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", statements()[current]
        )
        dependencies[current] = [
            table for table in referenced_tables if table in statements()
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = (
        f"{cte} AS (\n{statements()[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
