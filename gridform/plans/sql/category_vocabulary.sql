WITH cells AS (
    SELECT unnest([1, 2, 3]) AS column_no,
           unnest(['event_name', 'driver', 'team']) AS column_name,
           unnest(['EventName_', 'FullName_', 'TeamName_']) AS name_start,
           unnest([event_name, driver, team]) AS category
    FROM clean_race WHERE season BETWEEN 2018 AND 2025)
SELECT column_name, category, 8 + row_number() OVER (ORDER BY column_no, category) AS feature_index,
       name_start || category AS feature_name, count(*) AS n_rows
FROM cells
GROUP BY column_no, column_name, name_start, category
