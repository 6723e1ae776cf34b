"""Plain SQL statements of the streaming jobs' final tables, for checking them on DuckDB.

After the whole visit log has streamed in, each maintained table equals the
batch result over the whole log.
"""

from visitlens.plans.analysis_sql import (
    CLEAN_SESSIONS_SQL,
    EXIT_CATEGORIES_SQL,
    SESSION_REPORT_SQL,
    with_sessions,
)

STREAM_CLEAN_SESSIONS_SQL = CLEAN_SESSIONS_SQL
STREAM_EXIT_CATEGORIES_SQL = EXIT_CATEGORIES_SQL
STREAM_ITEM_VISITS_SQL = with_sessions("SELECT category, item_id, visit_count FROM item_counts")
STREAM_SESSION_REPORT_SQL = SESSION_REPORT_SQL
