"""DuckDB SQL reference implementations of the exact corpus reports, used to verify results in tests.

The queries enumerate every window and every pair, so they are only suitable for small tables.
"""

from pathlib import Path


def load_query(name: str) -> str:
    """Read the query from ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
