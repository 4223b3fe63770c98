WITH earlier AS (FROM raw_sessions WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
stored AS (
    WITH race_results AS (FROM earlier WHERE session_type = 'R'),
    quali_results AS (FROM earlier WHERE session_type = 'Q'),
    sprint_results AS (FROM earlier WHERE session_type = 'S')
    SELECT season, event_name, driver, team,
           [grid_pos, quali_pos, best_quali_s, sprint_points, team_form_pts,
            driver_form_pts, driver_form_pos, track_pts, track_pos, top5] AS was
    FROM (${feature_table})),
fresh AS (
    SELECT * EXCLUDE (result_id, series_id, round_no),
           [grid_pos, quali_pos, best_quali_s, sprint_points, team_form_pts,
            driver_form_pts, driver_form_pos, track_pts, track_pos, top5] AS now
    FROM feature_table)
SELECT * EXCLUDE (was, now),
       CASE WHEN was IS NULL THEN 'inserted'
            WHEN list_bool_or([coalesce(abs(now[i] - was[i]) > 1e-6, now[i] IS DISTINCT FROM was[i])
                               FOR i IN range(1, 11)]) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM fresh LEFT JOIN stored USING (season, event_name, driver, team)
