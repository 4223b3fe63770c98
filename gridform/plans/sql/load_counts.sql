WITH lines AS (
    SELECT unnest(['R', 'R', 'Q', 'Q', 'S', 'S']) AS session_type,
           unnest([false, true, false, true, false, true]) AS is_current),
counts AS (
    SELECT session_type, season = 2025 AS is_current,
           count(*) AS n_rows, count(DISTINCT (season, event_name)) AS n_events
    FROM raw_sessions WHERE season BETWEEN 2018 AND 2025 GROUP BY ALL)
SELECT session_type, is_current, coalesce(n_rows, 0) AS n_rows, coalesce(n_events, 0) AS n_events
FROM lines LEFT JOIN counts USING (session_type, is_current)
