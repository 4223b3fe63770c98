WITH texts AS (
    SELECT series_id, season, session_type,
           row_number() OVER (PARTITION BY series_id, season, session_type ORDER BY line_no) AS row_no,
           [nullif(fields[list_position(headings, h)], '') FOR h IN ['Q1', 'Q2', 'Q3', 'Laps']] AS written
    FROM season_file_lines WHERE fits),
listed AS (
    SELECT *, row_number() OVER (ORDER BY session_type <> 'R', session_type, row_no) AS place
    FROM season_csv_scan WHERE event_name IS NOT NULL),
events AS (
    SELECT series_id, season, event_name,
           (row_number() OVER (PARTITION BY series_id, season ORDER BY min(place)))::INT AS round_no
    FROM listed GROUP BY series_id, season, event_name),
seasons AS (
    SELECT series_id, season, sum(max(row_no)) OVER (ORDER BY series_id, season) - max(row_no) AS earlier
    FROM season_csv_scan GROUP BY series_id, season)
SELECT session_type, (earlier + row_no)::BIGINT AS result_id, series_id, season, round_no, event_name, driver, team,
       CASE WHEN session_type <> 'Q' THEN pos END AS finish_pos, grid_pos, status, points,
       written[1] AS q1, written[2] AS q2, written[3] AS q3,
       CASE WHEN isfinite(TRY_CAST(written[4] AS DOUBLE)) THEN TRY_CAST(written[4] AS DOUBLE) END AS laps,
       CASE WHEN session_type = 'Q' THEN pos END AS quali_pos
FROM listed
JOIN texts USING (series_id, season, session_type, row_no)
JOIN events USING (series_id, season, event_name)
JOIN seasons USING (series_id, season)
