"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results in tests.

Each ``sql/<name>.sql`` file contains one SELECT over the raw tables and other SQL files, which it references as
tables. The statements favour obvious correctness over performance.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return self-contained SQL statements by name, with their dependencies inlined as CTEs."""
    folders = [Path(__file__).parent, *extra_folders]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    dependencies = {
        name: queries.keys() & re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        for name, sql in queries.items()
    }
    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        required_ctes[name] = [
            *dict.fromkeys(
                cte for dep in sorted(dependencies[name]) for cte in required_ctes[dep]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in required_ctes.items()
    }
