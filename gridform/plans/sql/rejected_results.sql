WITH issued AS (
    SELECT session_type, result_id, season, event_name, driver, team, count(*) AS copies
    FROM raw_sessions GROUP BY ALL)
SELECT i.* EXCLUDE (copies),
       CASE WHEN k.result_id IS NULL THEN 'no_name'
            WHEN k.result_id > i.result_id THEN 'superseded' ELSE 'repeated' END AS reason,
       CASE WHEN reason = 'repeated' THEN copies - 1 ELSE copies END AS dropped_rows,
       k.result_id AS kept_id
FROM issued i LEFT JOIN clean_sessions k USING (session_type, season, event_name, driver, team)
WHERE dropped_rows > 0
