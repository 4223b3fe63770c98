SELECT * REPLACE (
    coalesce(finish_pos, 20) AS finish_pos,
    coalesce(nullif(grid_pos, 0), 20) AS grid_pos,
    CASE WHEN quali_pos = 0 THEN 20 ELSE coalesce(quali_pos, nullif(grid_pos, 0), 20) END AS quali_pos,
    coalesce(best_quali_s, max(best_quali_s) OVER (PARTITION BY season, event_name)) AS best_quali_s,
    coalesce(sprint_points, 0) AS sprint_points)
FROM joined_sessions
