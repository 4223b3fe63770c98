WITH cells AS (
    SELECT forecaster, unnest([0, 0, 1, 1]) AS top5, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT forecaster FROM labeled_forecasts))
SELECT forecaster, top5, predicted, count(forecast_id) AS n_rows
FROM cells LEFT JOIN labeled_forecasts USING (forecaster, top5, predicted)
GROUP BY ALL
