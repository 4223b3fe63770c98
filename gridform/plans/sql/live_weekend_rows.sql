SELECT n.series_id, season, n.round_no, event_name, driver, team,
       20::DOUBLE AS finish_pos, coalesce(nullif(q.pos, 0), 20) AS grid_pos,
       'Unknown' AS status, 'Other DNF' AS status_category, NULL::DOUBLE AS points,
       coalesce(nullif(q.pos, 0), 20) AS quali_pos,
       coalesce(q.best_quali_s, max(q.best_quali_s) OVER (PARTITION BY season, event_name)) AS best_quali_s,
       coalesce(CASE WHEN n.sprint_started THEN s.points END, 0) AS sprint_points
FROM next_event n
JOIN (FROM live_session_results WHERE session_type = 'Q') q USING (season, event_name)
LEFT JOIN (FROM live_session_results WHERE session_type = 'S') s USING (season, event_name, driver, team)
