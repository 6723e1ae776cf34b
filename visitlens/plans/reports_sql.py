"""Plain SQL statements of the report jobs, for checking them on DuckDB."""

from visitlens.plans.analysis_sql import session_ctes, with_sessions

DEVICE_SESSION_STATS_SQL = with_sessions(
    """
SELECT device, count(*) AS n_sessions, avg(n_events) AS avg_length,
       any_value(top.category) AS top_exit_category, any_value(top.n) AS top_exit_count
FROM owned LEFT JOIN top USING (device)
GROUP BY device
""",
    """
devices AS (
    SELECT c.user_id, c.session_id, l.device
    FROM clean c JOIN loaded l USING (event_id)
    WHERE l.device IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.user_id, c.session_id ORDER BY c.ts, c.event_id) = 1
),
owned AS (
    SELECT d.device, n.n_events, k.category
    FROM devices d JOIN lengths n USING (user_id, session_id) JOIN exits e USING (user_id, session_id)
    LEFT JOIN catalog k ON k.item_id = e.exit_item_id
),
top AS (
    SELECT device, category, count(*) AS n FROM owned WHERE category IS NOT NULL GROUP BY device, category
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY count(*) DESC, category) = 1
)""",
)

_IN_TIME = session_ctes("t_").replace(
    'AND "timestamp" IS NOT NULL', 'AND "timestamp" IS NOT NULL AND epoch_us(received_at) - "timestamp" * 1000000 <= 3600000000')

LATE_ARRIVAL_REPORT_SQL = with_sessions(
    """
SELECT d.day, n_visits, n_late, n_late / n_visits AS late_share, coalesce(c.n, 0) AS n_changed_sessions
FROM days d LEFT JOIN (SELECT day, count(*) AS n FROM changed GROUP BY day) c ON c.day = d.day
""",
    f"""{_IN_TIME},
days AS (
    SELECT CAST(ts AS DATE) AS day, count(*) AS n_visits,
           count(*) FILTER (WHERE epoch_us(received_at) - sec * 1000000 > 3600000000) AS n_late
    FROM loaded GROUP BY 1
),
changed AS (
    SELECT CAST(min(ts) AS DATE) AS day FROM clean GROUP BY user_id, session_id
    HAVING list(event_id ORDER BY event_id) NOT IN
        (SELECT list(event_id ORDER BY event_id) FROM t_clean GROUP BY user_id, session_id)
)""",
)

PERFORMER_SCORECARD_SQL = with_sessions(
    """
SELECT k.item_id, k.category, coalesce(v.n, 0) AS n_visits, coalesce(v.viewers, 0) AS n_viewers,
       coalesce(e.n, 0) AS n_exits, coalesce(e.n, 0) / v.n AS bounce_rate,
       coalesce(r.n, 0) AS n_ratings, r.mean AS mean_rating
FROM catalog k
LEFT JOIN (SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS viewers FROM clean GROUP BY item_id) v ON v.item_id = k.item_id
LEFT JOIN (SELECT exit_item_id, count(*) AS n FROM exits GROUP BY exit_item_id) e ON e.exit_item_id = k.item_id
LEFT JOIN (SELECT item_id, count(interaction) AS n, avg(interaction) AS mean FROM interactions GROUP BY item_id) r ON r.item_id = k.item_id
"""
)

ATTRIBUTE_TRANSITIONS_SQL = with_sessions(
    """
SELECT attribute, value, next_value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY attribute, value) AS probability
FROM pairs WHERE value IS NOT NULL AND next_value IS NOT NULL
GROUP BY attribute, value, next_value
""",
    """
steps AS (
    SELECT a.category AS c1, b.category AS c2, a.hair AS h1, b.hair AS h2, a.eyes AS e1, b.eyes AS e2
    FROM clean x JOIN clean y ON x.user_id = y.user_id AND x.session_id = y.session_id AND y.position = x.position + 1
    JOIN catalog a ON a.item_id = x.item_id JOIN catalog b ON b.item_id = y.item_id
),
pairs AS (
    SELECT 'category' AS attribute, c1 AS value, c2 AS next_value FROM steps
    UNION ALL SELECT 'hair', h1, h2 FROM steps
    UNION ALL SELECT 'eyes', e1, e2 FROM steps
)""",
)

RECOMMEND_BY_CONTENT_SQL = with_sessions(
    """
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS INTEGER) AS rank, other AS value
FROM (
    SELECT request_id, other, i.position * 1000 + a.place * 100 + r.place AS place
    FROM (SELECT request_id, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS position FROM session_requests) i
    JOIN attributes a ON a.item_id = i.item_id JOIN related r ON r.value = a.value
)
GROUP BY request_id, other
""",
    """
attributes AS (
    SELECT item_id, 1 AS place, 'category' AS attribute, category AS value FROM catalog
    UNION ALL SELECT item_id, 2, 'hair', hair FROM catalog
    UNION ALL SELECT item_id, 3, 'eyes', eyes FROM catalog
),
trained AS (
    SELECT DISTINCT attribute, value FROM clean c JOIN attributes a ON a.item_id = c.item_id WHERE value IS NOT NULL
),
related AS (
    SELECT a.value, b.value AS other,
           row_number() OVER (PARTITION BY a.value ORDER BY a.value <> b.value, bool_or(a.attribute = b.attribute) DESC, b.value) AS place
    FROM trained a CROSS JOIN trained b
    GROUP BY a.value, b.value
    QUALIFY place <= 10
)""",
)
