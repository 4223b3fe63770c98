WITH c AS (
    SELECT *, least(q1_s, q2_s, q3_s) AS best_quali_s
    FROM season_csv_scan WHERE event_name IS NOT NULL AND driver IS NOT NULL AND team IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY series_id, season, event_name, session_type, driver, team)),
s AS (
    SELECT * REPLACE (nullif(status, '') AS status, coalesce(points, sprint_points) AS points),
           coalesce(finish_pos, quali_pos) AS pos
    FROM clean_sessions),
compared AS (
    SELECT series_id, season, event_name, session_type, driver, team,
           CASE WHEN result_id IS NULL THEN 'only_cached'
                WHEN row_no IS NULL THEN 'only_stored'
                WHEN c.status IS DISTINCT FROM s.status OR list_bool_or([
                    (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-7
                    FOR pair IN [[c.pos, s.pos], [c.grid_pos, s.grid_pos], [c.points, s.points],
                                 [c.best_quali_s, s.best_quali_s]]]) THEN 'changed' END AS finding,
           c.pos AS cached_pos, s.pos AS stored_pos, c.grid_pos AS cached_grid_pos, s.grid_pos AS stored_grid_pos,
           c.status AS cached_status, s.status AS stored_status, c.points AS cached_points, s.points AS stored_points,
           c.best_quali_s AS cached_best_quali_s, s.best_quali_s AS stored_best_quali_s
    FROM c FULL JOIN s USING (series_id, season, event_name, session_type, driver, team))
SELECT * FROM compared
SEMI JOIN c USING (series_id, season, event_name, session_type)
SEMI JOIN s USING (series_id, season, event_name, session_type)
WHERE finding IS NOT NULL
