WITH teams AS (
    SELECT team, list(event_points ORDER BY season DESC, round_no DESC, event_name DESC) AS totals
    FROM team_event_totals GROUP BY team)
SELECT team, round_even(list_avg(totals[1:3]) * 100, 0) / 100 AS next_team_pts,
       row_number() OVER (ORDER BY next_team_pts DESC, team) AS form_rank
FROM teams
