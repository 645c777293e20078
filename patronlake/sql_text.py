"""Load and render the reference SQL that defines each query's expected result.

Each package keeps these statements in its `sql` folder. They are written for DuckDB, favouring
clarity over performance, so that tests can validate the Spark jobs against them.

In a template, `{{name}}` expands to a parameter value or to the named statement as a subquery.
`{{name as_of=2026-05-31}}` overrides a subquery parameter with a literal or another parameter, and
`{{*rows}}` includes the statement named by the parameter `rows`.
"""

import re
from functools import cache
from pathlib import Path

from patronlake.period import REPORT_DATE

# `missing` is the string treated as null on load: none for the archive, '' for CSV files.
DEFAULTS = {
    "as_of": REPORT_DATE.isoformat(),
    "delivered_by": "infinity",
    "missing": "NULL",
}

_PLACEHOLDER = re.compile(r"\{\{(.+?)\}\}")


def has_statement(name: str) -> bool:
    """Return whether any package defines a SQL statement with this name."""
    return name in _find_sql_files()


def render_statement(name: str, /, **parameters: str) -> str:
    """Render the SQL template `name`. The result queries views named after the archive's tables."""
    if not has_statement(name):
        raise LookupError(f"There is no SQL statement called {name}.")
    context = DEFAULTS | parameters

    def render_placeholder(match: re.Match) -> str:
        target, *overrides = match[1].split()
        if target in context:
            return context[target]
        subquery = context[target[1:]] if target.startswith("*") else target
        pairs = (pair.split("=") for pair in overrides)
        return f"(\n{render_statement(subquery, **context | {key: context.get(value, value) for key, value in pairs})})"

    return _PLACEHOLDER.sub(
        render_placeholder, _find_sql_files()[name].read_text(encoding="utf-8")
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
