"""DuckDB SQL reference implementations of the exact queries, over views named after the input tables.

The statements favor obvious correctness over speed: they enumerate individual minutes, compare all
pairs and rebuild the table before every run. The tests check the Spark queries against them.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return a query's SQL statement with all placeholders expanded."""
    return expand(
        (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand(text: str) -> str:
    """Replace each `${name}` placeholder with the contents of `shared/name.sql`."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: get_statement(f"shared/{match[1]}").rstrip(), text
    )
