"""Reference SQL definitions of the queries, stored in each package's ``sql/`` directory.

They target DuckDB and are not optimized for scale; the tests compare the Spark results against
them. A ``${name}`` placeholder expands to the definition with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("*/sql/*.sql")}


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_files())


def load_sql_definition(name: str) -> str:
    """Return the expanded SQL for ``name``, which reads views named after the warehouse tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), sql)
