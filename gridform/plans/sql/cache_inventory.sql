WITH states AS (
    SELECT series_id, season, session_type,
           CASE WHEN csv_text IS NULL THEN 'absent' WHEN csv_text = '' THEN 'empty' ELSE 'present' END AS file_state
    FROM (SELECT *, unnest(['R', 'Q', 'S']) AS session_type FROM scheduled_seasons)
    LEFT JOIN named_season_files USING (series_id, season, session_type))
SELECT series_id, season, session_type, file_state,
       count(*) FILTER (fits) AS n_rows, count(*) FILTER (NOT fits) AS n_rejected
FROM states LEFT JOIN season_file_lines USING (series_id, season, session_type)
GROUP BY ALL
