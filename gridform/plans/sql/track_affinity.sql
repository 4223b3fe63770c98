SELECT season, event_name, driver, team,
       (count(*) OVER earlier)::INT AS n_visits,
       coalesce(avg(score) OVER earlier, driver_form_pts) AS track_pts,
       coalesce(avg(place) OVER earlier, driver_form_pos) AS track_pos
FROM scored_weekend JOIN driver_form USING (season, event_name, driver, team)
WINDOW earlier AS (
    PARTITION BY driver, event_name ORDER BY season, round_no, result_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
