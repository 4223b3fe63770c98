WITH cells AS (
    SELECT CASE session_type WHEN 'R' THEN 'race' WHEN 'Q' THEN 'quali' ELSE 'sprint' END || '_results' AS table_name,
           season,
           unnest([CASE session_type WHEN 'Q' THEN 'quali_pos' ELSE 'finish_pos' END, 'grid_pos', 'points', 'laps'])
               AS column_name,
           unnest([coalesce(finish_pos, quali_pos), grid_pos, points, laps]) AS stored
    FROM raw_sessions)
SELECT table_name, season, column_name,
       count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT *, nullif(stored, 'NaN'::DOUBLE) AS x FROM cells)
GROUP BY ALL
