SELECT forecaster, season,
       count(*) FILTER (top5 = 1 AND predicted = 1) AS tp,
       count(*) FILTER (top5 = 0 AND predicted = 1) AS fp,
       count(*) FILTER (top5 = 1 AND predicted = 0) AS fn,
       count(*) FILTER (top5 = 0 AND predicted = 0) AS tn,
       avg((top5 = predicted)::INT) AS accuracy
FROM labeled_forecasts
GROUP BY ALL
