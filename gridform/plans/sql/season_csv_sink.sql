SELECT DISTINCT session_type, result_id, series_id, season, round_no,
       nullif(event_name, '') AS event_name, nullif(driver, '') AS driver, nullif(team, '') AS team,
       nullif(coalesce(finish_pos, quali_pos), 'NaN'::DOUBLE) AS pos, nullif(grid_pos, 'NaN'::DOUBLE) AS grid_pos,
       nullif(status, '') AS status, nullif(points, 'NaN'::DOUBLE) AS points,
       nullif(q1, '') AS q1, nullif(q2, '') AS q2, nullif(q3, '') AS q3
FROM raw_sessions
SEMI JOIN race_results USING (series_id, season)
SEMI JOIN quali_results USING (series_id, season)
