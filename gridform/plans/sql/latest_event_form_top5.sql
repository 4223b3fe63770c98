SELECT series_id, season, round_no, event_name,
       (row_number() OVER (PARTITION BY series_id ORDER BY driver_form_pts DESC, driver, team))::INT AS form_rank,
       driver, team, driver_form_pts
FROM feature_table JOIN latest_event USING (series_id, season, round_no, event_name)
QUALIFY form_rank <= 5
