WITH cells AS (
    SELECT season = 2025 AS is_current, unnest(['status', 'status_category']) AS column_name,
           unnest([status, status_category]) AS value_text
    FROM clean_race WHERE season BETWEEN 2018 AND 2025)
SELECT is_current, column_name, value_text, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY is_current, column_name ORDER BY count(*) DESC, value_text))::INT AS count_rank
FROM cells
WHERE value_text IS NOT NULL
GROUP BY is_current, column_name, value_text
