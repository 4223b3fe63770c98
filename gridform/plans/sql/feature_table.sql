SELECT result_id, series_id, season, round_no, event_name, driver, team,
       grid_pos, quali_pos, best_quali_s, sprint_points,
       team_form_pts, driver_form_pts, driver_form_pos, track_pts, track_pos,
       (finish_pos <= 5)::INT AS top5
FROM weekend_table
JOIN team_form USING (team, season, round_no, event_name)
JOIN driver_form USING (season, event_name, driver, team)
JOIN track_affinity USING (season, event_name, driver, team)
