WITH cells AS (
    SELECT result_id, unnest(['event_name', 'driver', 'team']) AS column_name,
           unnest([event_name, driver, team]) AS category
    FROM feature_table)
SELECT result_id, feature_index, feature_name, feature_value FROM feature_values
UNION ALL
SELECT result_id, feature_index, feature_name, 1 FROM cells JOIN category_vocabulary USING (column_name, category)
