WITH drivers AS (
    SELECT driver,
           list(coalesce(points, 0) ORDER BY season DESC, round_no DESC, event_name DESC, result_id DESC) AS scores,
           count(*) AS n_races,
           count(*) FILTER (status IS NULL OR points IS NULL OR best_quali_s IS NULL) AS n_incomplete
    FROM weekend_table GROUP BY driver),
team_events AS (
    SELECT team, season, round_no, event_name, sum(coalesce(points, 0)) AS total FROM weekend_table GROUP BY ALL),
teams AS (
    SELECT team, list(total ORDER BY season DESC, round_no DESC, event_name DESC) AS totals
    FROM team_events GROUP BY team)
SELECT driver, team,
       round_even(list_avg(scores[1:3]) * 100, 0) / 100 AS next_driver_pts,
       next_driver_pos,
       round_even(list_avg(totals[1:3]) * 100, 0) / 100 AS next_team_pts,
       n_races, n_incomplete
FROM current_form JOIN drivers USING (driver) JOIN teams USING (team)
