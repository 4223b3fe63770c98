WITH loaded AS (
    SELECT *, row_no AS result_id, pos AS finish_pos, pos AS quali_pos,
           [floor(lap / 86400)::BIGINT || ' days ' || strftime(make_timestamp(round(lap * 1e6)::BIGINT), '%H:%M:%S.%f')
            FOR lap IN [q1_s, q2_s, q3_s]] AS laps
    FROM season_load
    JOIN (SELECT DISTINCT series_id, season, event_name, round_no FROM event_schedule)
    USING (series_id, season, event_name)),
race_results AS (FROM loaded WHERE session_type = 'R'),
quali_results AS (SELECT *, laps[1] AS q1, laps[2] AS q2, laps[3] AS q3 FROM loaded WHERE session_type = 'Q'),
sprint_results AS (FROM loaded WHERE session_type = 'S')
SELECT * EXCLUDE (result_id) FROM (${feature_table})
