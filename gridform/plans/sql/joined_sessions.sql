SELECT r.*, q.quali_pos, q.best_quali_s, s.sprint_points
FROM clean_race r
LEFT JOIN clean_quali q USING (season, event_name, driver, team)
LEFT JOIN clean_sprint s USING (season, event_name, driver, team)
WHERE season BETWEEN 2018 AND 2025
