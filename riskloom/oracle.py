"""DuckDB SQL for the queries whose result plain SQL can state, collected from the
modules that define them (each statement lives beside its query's code)."""

from __future__ import annotations
from riskloom.plans.lifecycle import EOL_PROGRESS_SQL, EOL_ROWS_SQL, EOL_STATUS_SQL, EOL_WINDOW_SQL

SQL: dict[str, str] = {
    "eol_rows": EOL_ROWS_SQL,
    "eol_status": EOL_STATUS_SQL,
    "eol_window": EOL_WINDOW_SQL,
    "eol_progress": EOL_PROGRESS_SQL,
}
