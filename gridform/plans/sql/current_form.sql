WITH drivers AS (SELECT * FROM season_end_form QUALIFY season = max(season) OVER (PARTITION BY driver))
SELECT row_number() OVER (ORDER BY next_driver_pts DESC, driver) AS form_rank,
       driver, team, next_driver_pts, next_driver_pos, t.next_team_pts
FROM drivers JOIN current_team_form t USING (team)
