WITH picked AS (
    SELECT series_id, season, session_type, line_no,
           [nullif(fields[list_position(headings, h)], '') FOR h IN ['EventName', 'FullName', 'TeamName', 'Status']]
               AS texts,
           [CASE WHEN isfinite(n) THEN n END
            FOR n IN [TRY_CAST(fields[list_position(headings, h)] AS DOUBLE)
                      FOR h IN ['Position', 'GridPosition', 'Points']]] AS numbers,
           [CASE WHEN regexp_full_match(lap, '\d+ days ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 THEN epoch_us(TRY_CAST(lap AS INTERVAL)) / 1e6 END
            FOR lap IN [fields[list_position(headings, h)] FOR h IN ['Q1', 'Q2', 'Q3']]] AS laps
    FROM season_file_lines WHERE fits)
SELECT series_id, season, session_type,
       (row_number() OVER (PARTITION BY series_id, season, session_type ORDER BY line_no))::INT AS row_no,
       texts[1] AS event_name, texts[2] AS driver, texts[3] AS team, numbers[1] AS pos, numbers[2] AS grid_pos,
       texts[4] AS status, numbers[3] AS points, laps[1] AS q1_s, laps[2] AS q2_s, laps[3] AS q3_s
FROM picked
