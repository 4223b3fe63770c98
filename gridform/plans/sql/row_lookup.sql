SELECT 'status_debris' AS lookup_name, * FROM weekend_table WHERE status = 'Debris'
UNION ALL SELECT 'no_quali_time', * FROM weekend_table WHERE best_quali_s IS NULL
UNION ALL SELECT 'no_quali_pos', * FROM weekend_table WHERE quali_pos IS NULL
