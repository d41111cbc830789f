"""Reference queries, in DuckDB SQL, that define each job's expected output.

Each is stored next to its job as ``<job>.sql`` and reads the input tables as views of the same names.
The tests compare every job with its reference query. A ``-- include: NAME`` line inlines ``NAME.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"^ *-- include: (\w+)$", re.MULTILINE)


def reference_sql(name: str) -> str:
    """Return a job's reference query with all includes expanded."""
    return expand_includes(sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return _INCLUDE.sub(lambda match: reference_sql(match[1]).rstrip(), sql)


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
