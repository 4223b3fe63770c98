WITH listed AS (
    SELECT * EXCLUDE (entries), unnest(entries, recursive := true), generate_subscripts(entries, 1) AS entry_no
    FROM latest_calls WHERE error_text IS NULL)
SELECT series_id, season, session_type,
       (row_number() OVER (PARTITION BY series_id, season, session_type ORDER BY fetch_id, entry_no))::INT AS row_no,
       event_name, nullif(driver, '') AS driver, nullif(team, '') AS team,
       nullif(pos, 'NaN'::DOUBLE) AS pos, nullif(grid_pos, 'NaN'::DOUBLE) AS grid_pos,
       nullif(status, '') AS status, nullif(points, 'NaN'::DOUBLE) AS points,
       q1_us / 1e6 AS q1_s, q2_us / 1e6 AS q2_s, q3_us / 1e6 AS q3_s
FROM listed
