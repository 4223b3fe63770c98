SELECT forecast_id, forecaster, season, event_name, driver, team, probability,
       (probability > 0.5)::INT AS predicted,
       CASE WHEN finish_pos <= 5 THEN 1 ELSE 0 END AS top5
FROM standing_forecasts JOIN clean_race USING (season, event_name, driver, team)
