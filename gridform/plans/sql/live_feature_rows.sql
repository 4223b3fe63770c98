WITH team_events AS (
    SELECT l.season, l.event_name, l.driver, l.team, t.event_points, t.mean_pos
    FROM live_weekend_rows l JOIN team_event_totals t
      ON t.team = l.team AND (t.season, t.round_no) < (l.season, l.round_no)
    QUALIFY row_number() OVER (PARTITION BY l.season, l.event_name, l.driver, l.team
                               ORDER BY t.season DESC, t.round_no DESC, t.event_name DESC) <= 3),
races AS (
    SELECT l.season, l.event_name, l.driver, l.team, w.score, w.place, w.event_name = l.event_name AS here,
           row_number() OVER (PARTITION BY l.season, l.event_name, l.driver, l.team
                              ORDER BY w.season DESC, w.round_no DESC, w.event_name DESC, w.result_id DESC) AS age,
           row_number() OVER (PARTITION BY l.season, l.event_name, l.driver, l.team, w.event_name
                              ORDER BY w.season DESC, w.round_no DESC, w.result_id DESC) AS visit_age
    FROM live_weekend_rows l JOIN scored_weekend w
      ON w.driver = l.driver AND (w.season, w.round_no) < (l.season, l.round_no)),
of_team AS (
    SELECT season, event_name, driver, team, avg(event_points) AS team_pts, avg(mean_pos) AS team_pos
    FROM team_events GROUP BY ALL),
of_driver AS (
    SELECT season, event_name, driver, team,
           avg(score) FILTER (age <= 3) AS own_pts, avg(place) FILTER (age <= 3) AS own_pos,
           avg(score) FILTER (here AND visit_age <= 3) AS here_pts,
           avg(place) FILTER (here AND visit_age <= 3) AS here_pos
    FROM races GROUP BY ALL)
SELECT series_id, season, round_no, event_name, driver, team, grid_pos, quali_pos, best_quali_s, sprint_points,
       coalesce(team_pts, 0) AS team_form_pts,
       coalesce(own_pts, team_form_pts / 2) AS driver_form_pts,
       coalesce(own_pos, team_pos, 10) AS driver_form_pos,
       coalesce(here_pts, driver_form_pts) AS track_pts,
       coalesce(here_pos, driver_form_pos) AS track_pos
FROM live_weekend_rows
LEFT JOIN of_team USING (season, event_name, driver, team)
LEFT JOIN of_driver USING (season, event_name, driver, team)
