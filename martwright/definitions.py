"""Reference DuckDB SQL that defines each query's expected result, independently of the Spark implementation.

The statements are stored in ``sql/`` directories next to the queries and reference the input tables by name. A
``${name}`` placeholder expands to another statement as a subquery.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def _find_sql_files(name: str, roots: Sequence[Path]) -> list[Path]:
    return [file for root in roots for file in root.rglob(f"sql/{name}.sql")]


def has_sql_definition(name: str, roots: Sequence[Path] = (PACKAGE_DIR,)) -> bool:
    return bool(_find_sql_files(name, roots))


def load_sql_definition(name: str, roots: Sequence[Path] = (PACKAGE_DIR,)) -> str:
    """Load ``<name>.sql`` from under one of the ``roots`` and recursively expand its placeholders."""
    files = _find_sql_files(name, roots)
    if len(files) != 1:
        raise KeyError(f"Found {len(files)} SQL definitions of {name}")
    sql = files[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1], roots)})", sql
    )
