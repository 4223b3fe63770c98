WITH drivers AS (
    SELECT s.season, driver,
           list(w.team ORDER BY w.season DESC, round_no DESC, event_name DESC, result_id DESC)[1] AS team,
           list(score ORDER BY w.season DESC, round_no DESC, event_name DESC, result_id DESC) AS scores,
           list(place ORDER BY w.season DESC, round_no DESC, event_name DESC, result_id DESC)
               FILTER (place IS NOT NULL) AS places
    FROM (SELECT DISTINCT season, driver FROM scored_weekend) s JOIN scored_weekend w USING (driver)
    WHERE w.season <= s.season
    GROUP BY s.season, driver),
teams AS (
    SELECT s.season, team, list(event_points ORDER BY t.season DESC, round_no DESC, event_name DESC) AS totals
    FROM (SELECT DISTINCT season, team FROM team_event_totals) s JOIN team_event_totals t USING (team)
    WHERE t.season <= s.season
    GROUP BY s.season, team)
SELECT season, driver, team,
       round_even(list_avg(scores[1:3]) * 100, 0) / 100 AS next_driver_pts,
       round_even(list_avg(places[1:3]) * 100, 0) / 100 AS next_driver_pos,
       round_even(list_avg(totals[1:3]) * 100, 0) / 100 AS next_team_pts
FROM drivers JOIN teams USING (season, team)
