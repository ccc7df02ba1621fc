"""Reference implementations of the plans in plain DuckDB SQL, used by the tests to verify results.

The queries favour clarity and correctness over performance. Each file contains one query over the
dataset's tables and may select from another file by name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query(name: str, *extra_dirs: Path) -> str:
    """Load ``name.sql`` with its dependencies as CTEs, searching this package and ``extra_dirs``."""
    sql_files = {
        path.stem: path
        for sql_dir in (_SQL_DIR, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
