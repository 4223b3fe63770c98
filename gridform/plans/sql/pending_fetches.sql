SELECT e.series_id, season, e.round_no, event_name, session_type,
       count(DISTINCT fetch_id) AS attempts, first(error_text ORDER BY fetch_id DESC) AS last_error
FROM expected_sessions e
SEMI JOIN seasons_to_load USING (series_id, season)
LEFT JOIN session_fetches USING (season, event_name, session_type)
GROUP BY ALL
HAVING count(*) FILTER (error_text IS NULL AND len(entries) > 0) = 0
