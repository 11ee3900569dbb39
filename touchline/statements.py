"""Reference SQL for the queries, in DuckDB's dialect. The tests compare query results against it.

Each statement is in the ``sql`` directory of its query's package and can include another as a subquery
with ``{{name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql(name: str) -> str:
    """Return the named statement with its subquery placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
