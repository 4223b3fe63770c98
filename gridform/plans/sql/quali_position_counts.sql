SELECT is_current, quali_pos, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY is_current ORDER BY count(*) DESC, quali_pos))::INT AS count_rank
FROM (SELECT season = 2025 AS is_current, quali_pos FROM weekend_table)
GROUP BY is_current, quali_pos
