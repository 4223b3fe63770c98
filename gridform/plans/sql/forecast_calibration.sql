SELECT f.forecaster, band_no::INT AS band_no, band_no / 10 AS band_low, band_no / 10 + 0.1::DOUBLE AS band_high,
       count(probability) AS n_rows, count(*) FILTER (top5 = 1) AS n_positive,
       avg(probability) AS mean_probability, avg(top5) AS top5_share
FROM (SELECT DISTINCT forecaster, unnest(range(10)) AS band_no FROM labeled_forecasts) f
LEFT JOIN labeled_forecasts l ON l.forecaster = f.forecaster AND least(floor(probability * 10), 9) = band_no
GROUP BY f.forecaster, f.band_no
