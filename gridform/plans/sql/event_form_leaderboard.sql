SELECT season, event_name, driver, team,
       (row_number() OVER (PARTITION BY season, event_name ORDER BY driver_form_pts DESC, driver, team))::INT
           AS form_rank,
       points, driver_form_pts, driver_form_pos, team_form_pts
FROM feature_table JOIN weekend_table USING (season, event_name, driver, team)
