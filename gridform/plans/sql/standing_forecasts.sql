SELECT *
FROM forecasts
WHERE driver <> '' AND team <> '' AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY forecaster, season, event_name, driver, team ORDER BY issued_at DESC, forecast_id DESC) = 1
