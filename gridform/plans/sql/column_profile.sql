WITH cells AS (
    SELECT 'race_results' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
    FROM race_results
    UNION ALL BY NAME
    SELECT 'quali_results' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
    FROM quali_results
    UNION ALL BY NAME
    SELECT 'sprint_results' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
    FROM sprint_results)
SELECT table_name, column_name,
       CASE cell.kind WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(cell.kind) END AS data_type,
       count(*) AS n_rows,
       count(cell.text) FILTER (NOT (cell.kind = 'DOUBLE' AND cell.text LIKE '%nan')) AS n_filled
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
GROUP BY ALL
