SELECT team, season, round_no, event_name,
       coalesce(avg(event_points) OVER earlier, 0) AS team_form_pts,
       coalesce(avg(mean_pos) OVER earlier, 10) AS team_form_pos
FROM team_event_totals
WINDOW earlier AS (PARTITION BY team ORDER BY season, round_no, event_name ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
