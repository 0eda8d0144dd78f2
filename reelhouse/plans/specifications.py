"""Reference DuckDB SQL, written for readability and used to validate query results.

Each `<name>.sql` file is stored next to the code it specifies. An `${other}` placeholder expands to
the statement in `<other>.sql`, which can reference any table defined in the enclosing query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def get_specification(name: str) -> str:
    """Return the fully expanded SQL statement, which reads views named after the input tables."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: get_specification(match[1]),
        _load_statements()[name],
    )


def has_specification(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parents[1].rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
