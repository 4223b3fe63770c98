SELECT session_type, series_id, season, round_no, event_name, driver, team,
       CASE session_type WHEN 'Q' THEN quali_pos ELSE finish_pos END AS pos, grid_pos, status,
       CASE session_type WHEN 'S' THEN sprint_points ELSE points END AS points, best_quali_s,
       'kept' AS change_type
FROM clean_sessions ANTI JOIN live_session_results USING (season, event_name, session_type)
UNION ALL BY NAME
SELECT l.* EXCLUDE (snapshot_id), CASE WHEN c.result_id IS NULL THEN 'inserted' ELSE 'replaced' END AS change_type
FROM live_session_results l LEFT JOIN clean_sessions c USING (session_type, season, event_name, driver, team)
