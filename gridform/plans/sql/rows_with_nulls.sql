SELECT *, concat_ws(',', CASE WHEN best_quali_s IS NULL THEN 'best_quali_s' END,
                         CASE WHEN points IS NULL THEN 'points' END,
                         CASE WHEN status IS NULL THEN 'status' END) AS null_columns
FROM weekend_table
WHERE null_columns <> ''
