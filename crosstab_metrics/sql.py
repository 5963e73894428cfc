"""Load DuckDB SQL reference implementations of the queries, which read views named after the tables.

The statements share no code with the Spark jobs, so tests use them to verify results independently.
Each is stored in the ``sql`` directory next to the corresponding job. A ``${name}`` placeholder
expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load ``name.sql`` from this package or ``extra_dirs`` and expand its placeholders."""
    paths = [
        path
        for search_dir in (_PACKAGE, *extra_dirs)
        for path in search_dir.rglob(f"{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_statement(match[1], *extra_dirs)})",
        template,
    )
