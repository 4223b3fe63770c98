SELECT series_id, season, round_no, event_name, event_format, starts_at AS race_starts_at
FROM schedule_scan
WHERE slot_no = 5 AND season = 2025 AND event_format IS DISTINCT FROM 'testing'
  AND starts_at > TIMESTAMP '2025-09-13 18:00:00'
