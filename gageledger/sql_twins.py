"""Load the reference DuckDB SQL that the tests compare query results against.

The reference SQL for `queries.name` is `sql/name.sql` next to that module. It may select from the
relations in `operators/sql/shared` and use the `trimmed(x)` and `reading(x)` macros.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SHARED_SQL_DIR = files("gageledger.operators") / "sql" / "shared"
# Listed in dependency order: each relation may select from earlier ones.
_SHARED_RELATIONS = (
    "judged_rows",
    "valid_rows",
    "valid_readings",
    "upserted_gages",
    "snapshot_rows",
    "snapshot_after_sync",
    "payload_documents",
    "payload_events",
    "payload_readings",
    "judged_payloads",
    "header_names",
    "header_fields",
    "header_records",
    "header_checks",
    "header_outcomes",
    "trial_values",
    "trial_lines",
    "judged_edits",
    "pivoted_readings",
    "summary_rows",
    "latest_calibrations",
    "master_bases",
    "current_masters",
    "master_paths",
    "admitted_rows",
)
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_MACROS = {
    "reading": r"try_cast(regexp_extract(trimmed($x), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(10, 5))",
    "trimmed": f"regexp_replace($x, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
}


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or None if it has none."""
    return load_named_sql(query.__module__, query.__name__)


def load_named_sql(module: str, name: str) -> str | None:
    """Load a module's `sql/<name>.sql` with shared CTEs and macros inlined, or return None if it does not exist."""
    sql_file = files(module) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    statement, ctes = sql_file.read_text(), []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"(FROM|JOIN) {name}\b", statement + "".join(ctes)):
            ctes.insert(
                0, f"{name} AS (\n{(_SHARED_SQL_DIR / f'{name}.sql').read_text()})"
            )
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
    for name, body in _MACROS.items():
        statement = re.sub(
            rf"\b{name}\(([^()]*)\)",
            lambda match: body.replace("$x", match[1]),
            statement,
        )
    return statement
