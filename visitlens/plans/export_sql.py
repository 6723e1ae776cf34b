"""Plain SQL statements of the export queries, for checking the Spark jobs on DuckDB."""

from visitlens.plans.analysis_sql import with_sessions

EXPORT_SESSION_LINES_SQL = with_sessions(
    "SELECT user_id, session_id, array_to_string(list(item_id ORDER BY position), ',') || chr(9) || "
    "CAST(arg_max(item_id, position) AS VARCHAR) AS line FROM clean GROUP BY user_id, session_id"
)
EXPORT_EVAL_SESSIONS_SQL = with_sessions(
    "SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(session_id AS VARCHAR) AS session_id, "
    "array_to_string(list(item_id ORDER BY position), ',') AS session_items FROM clean GROUP BY user_id, session_id"
)
