SELECT series_id, season, round_no, event_name,
       unnest(CASE WHEN season >= 2024 AND event_format ILIKE '%sprint%' THEN ['R', 'Q', 'S'] ELSE ['R', 'Q'] END)
           AS session_type
FROM completed_events
