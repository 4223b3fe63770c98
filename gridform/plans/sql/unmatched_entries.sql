WITH entrants AS (
    SELECT season, event_name, driver, team,
           bool_or(session_type = 'R') AS in_race,
           bool_or(session_type = 'Q') AS in_quali,
           bool_or(session_type = 'S') AS in_sprint
    FROM clean_sessions WHERE season BETWEEN 2018 AND 2025 GROUP BY ALL)
SELECT *,
       bool_or(in_race) OVER (PARTITION BY season, event_name) AS event_has_race,
       bool_or(in_quali) OVER (PARTITION BY season, event_name) AS event_has_quali
FROM entrants
QUALIFY NOT (in_race AND in_quali)
