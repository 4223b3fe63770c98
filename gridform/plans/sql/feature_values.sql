SELECT result_id, season, unnest(range(9)) AS feature_index,
       unnest(['grid_pos', 'quali_pos', 'best_quali_s', 'sprint_points', 'team_form_pts',
               'driver_form_pts', 'driver_form_pos', 'track_pts', 'track_pos']) AS feature_name,
       unnest([grid_pos, quali_pos, best_quali_s, sprint_points, team_form_pts,
               driver_form_pts, driver_form_pos, track_pts, track_pos]) AS feature_value
FROM feature_table
