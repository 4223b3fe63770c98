SELECT season, event_name, driver, team,
       e.feature_index AS event_index, d.feature_index AS driver_index, t.feature_index AS team_index,
       (3 - list_count([event_index, driver_index, team_index]))::INT AS n_unseen
FROM live_weekend_rows
LEFT JOIN category_vocabulary e ON e.column_name = 'event_name' AND e.category = event_name
LEFT JOIN category_vocabulary d ON d.column_name = 'driver' AND d.category = driver
LEFT JOIN category_vocabulary t ON t.column_name = 'team' AND t.category = team
