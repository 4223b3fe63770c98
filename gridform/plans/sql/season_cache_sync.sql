WITH written AS (
    SELECT * REPLACE (
        translate(event_name, chr(13) || chr(10), '  ') AS event_name,
        translate(driver, chr(13) || chr(10), '  ') AS driver,
        translate(team, chr(13) || chr(10), '  ') AS team,
        translate(status, chr(13) || chr(10), '  ') AS status,
        CASE WHEN isfinite(pos) THEN pos END AS pos,
        CASE WHEN isfinite(grid_pos) THEN grid_pos END AS grid_pos,
        CASE WHEN isfinite(points) THEN points END AS points,
        CASE WHEN q1_s >= 0 THEN q1_s END AS q1_s,
        CASE WHEN q2_s >= 0 THEN q2_s END AS q2_s,
        CASE WHEN q3_s >= 0 THEN q3_s END AS q3_s)
    FROM session_ingest
    SEMI JOIN seasons_to_load USING (series_id, season)
    SEMI JOIN (FROM season_download WHERE outcome = 'saved') USING (series_id, season)
    WHERE session_type IN ('R', 'Q', 'S'))
SELECT *, 'download' AS origin FROM written
UNION ALL
SELECT *, 'cache' FROM season_csv_scan ANTI JOIN written USING (series_id, season, session_type)
