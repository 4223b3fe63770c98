SELECT e.*,
       (SELECT count(DISTINCT c.event_name) FROM season_csv_scan c
        WHERE c.series_id = e.series_id AND c.season = e.season AND c.session_type = e.session_type) AS cached_events
FROM expected_sessions e
ANTI JOIN seasons_to_load USING (series_id, season)
ANTI JOIN season_csv_scan USING (series_id, season, session_type, event_name)
