WITH winners AS (
    SELECT * FROM live_sessions
    WHERE len(entries) > 0
    QUALIFY row_number() OVER (
        PARTITION BY season, event_name, session_type ORDER BY published_at DESC, snapshot_id DESC) = 1),
listed AS (
    SELECT * EXCLUDE (entries), unnest(entries, recursive := true), generate_subscripts(entries, 1) AS entry_no
    FROM winners)
SELECT snapshot_id, series_id, season, round_no, event_name, session_type, driver, team,
       nullif(pos, 'NaN'::DOUBLE) AS pos, nullif(grid_pos, 'NaN'::DOUBLE) AS grid_pos, status,
       nullif(points, 'NaN'::DOUBLE) AS points, least(q1_us, q2_us, q3_us) / 1e6 AS best_quali_s
FROM listed
WHERE driver <> '' AND team <> ''
QUALIFY row_number() OVER (PARTITION BY snapshot_id, driver, team ORDER BY entry_no DESC) = 1
