WITH sprints AS (
    SELECT season, event_name, starts_at AS sprint_starts_at
    FROM schedule_scan
    WHERE session_name = 'Sprint' AND event_format ILIKE '%sprint%'
    QUALIFY row_number() OVER (PARTITION BY season, event_name ORDER BY slot_no) = 1)
SELECT series_id, season, round_no, event_name, race_starts_at, sprint_starts_at,
       (sprint_starts_at < TIMESTAMP '2025-09-13 18:00:00') IS TRUE AS sprint_started
FROM upcoming_events LEFT JOIN sprints USING (season, event_name)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round_no, event_name) = 1
