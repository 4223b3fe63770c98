SELECT season, event_name, driver, team,
       (count(*) OVER earlier)::INT AS n_prior,
       coalesce(avg(score) OVER earlier, team_form_pts / 2) AS driver_form_pts,
       coalesce(avg(place) OVER earlier, team_form_pos) AS driver_form_pos
FROM scored_weekend JOIN team_form USING (team, season, round_no, event_name)
WINDOW earlier AS (
    PARTITION BY driver ORDER BY season, round_no, event_name, result_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
