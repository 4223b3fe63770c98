SELECT result_id, series_id, season, round_no, event_name, driver, team,
       nullif(finish_pos, 'NaN'::DOUBLE) AS finish_pos,
       nullif(grid_pos, 'NaN'::DOUBLE) AS grid_pos,
       status,
       nullif(points, 'NaN'::DOUBLE) AS sprint_points
FROM sprint_results
WHERE driver <> '' AND team <> ''
QUALIFY row_number() OVER (PARTITION BY season, event_name, driver, team ORDER BY result_id DESC) = 1
