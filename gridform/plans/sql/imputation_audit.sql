SELECT j.series_id, j.season, count(*) AS n_rows,
       count(*) FILTER (j.grid_pos IS NULL OR j.grid_pos = 0) AS grid_filled,
       count(*) FILTER (j.finish_pos IS NULL) AS finish_filled,
       count(*) FILTER (j.quali_pos IS NULL) AS quali_from_grid,
       count(*) FILTER (j.quali_pos = 0) AS quali_zero,
       count(*) FILTER (j.best_quali_s IS NULL AND w.best_quali_s IS NOT NULL) AS time_filled,
       count(*) FILTER (w.best_quali_s IS NULL) AS time_missing
FROM joined_sessions j JOIN weekend_table w USING (result_id)
GROUP BY ALL
