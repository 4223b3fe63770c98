WITH slots AS (
    SELECT series_id, season, round_no, event_name, event_format,
           unnest([1, 2, 3, 4, 5]) AS slot_no,
           unnest([session1, session2, session3, session4, session5]) AS session_name,
           unnest([session1_date, session2_date, session3_date, session4_date, session5_date]) AS written
    FROM (SELECT DISTINCT * FROM event_schedule))
SELECT * EXCLUDE (written),
       CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(TRY_CAST(written AS TIMESTAMPTZ))) END AS starts_at
FROM slots
