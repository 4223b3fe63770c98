SELECT DISTINCT series_id, season, round_no, event_name, event_format,
       make_timestamp(epoch_us(event_date)) AS event_date
FROM event_schedule s
WHERE season BETWEEN 2018 AND 2025
  AND event_format IS DISTINCT FROM 'testing'
  AND (s.event_date > TIMESTAMPTZ '2025-09-13 18:00:00+00') IS NOT TRUE
