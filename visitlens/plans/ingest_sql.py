"""Plain SQL statements of the ingest queries, for checking the Spark jobs on DuckDB."""

LOAD_CATALOG_SQL = """
SELECT item_id, category, hair, eyes, line_no FROM performers
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
"""

CATALOG_CONFLICTS_SQL = """
SELECT item_id, sum(n) AS n_rows, count(*) AS n_variants, min(first_line) AS kept_line_no
FROM (SELECT item_id, category, hair, eyes, count(*) AS n, min(line_no) AS first_line
      FROM performers GROUP BY item_id, category, hair, eyes)
GROUP BY item_id HAVING count(*) >= 2
"""

LOAD_VIEWERS_SQL = "SELECT user_id, country, signed_up_at FROM viewers"

LOAD_VISITS_SQL = """
SELECT event_id, user_id, item_id, make_timestamp("timestamp" * 1000000) AS ts, received_at, device, referrer
FROM visits
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""

VISIT_QUALITY_REPORT_SQL = """
SELECT 'null_user' AS reason, count(*) FILTER (WHERE user_id IS NULL) AS n_rows FROM visits
UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item_id IS NULL) FROM visits
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM visits
UNION ALL SELECT 'repeated_delivery', count(*) - count(DISTINCT event_id) FROM visits
UNION ALL SELECT 'unknown_user', count(*) FROM visits
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'unknown_item', count(*) FROM visits
    WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM performers WHERE item_id IS NOT NULL)
"""
