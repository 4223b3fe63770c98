SELECT e.*,
       NOT EXISTS (FROM raw_sessions r WHERE r.season = e.season AND r.event_name = e.event_name) AS whole_event
FROM expected_sessions e ANTI JOIN raw_sessions USING (season, event_name, session_type)
