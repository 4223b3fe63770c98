SELECT *, coalesce(points, 0) + sprint_points AS score,
       CASE WHEN status_category <> 'Mechanical' THEN finish_pos END AS place
FROM weekend_table
