SELECT forecaster, season, event_name,
       (row_number() OVER (PARTITION BY forecaster, season, event_name ORDER BY probability DESC, driver, team))::INT
           AS pred_rank,
       driver, team, probability,
       printf('%.1f%%', round_even((probability * 100) * 10, 0) / 10) AS probability_pct
FROM standing_forecasts
QUALIFY pred_rank <= 5
