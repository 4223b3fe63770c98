WITH banded AS (
    SELECT forecast_id, s.forecaster, s.season, s.event_name, s.driver, s.team, s.probability, top5,
           least(floor(s.probability * 10), 9) AS band_no
    FROM standing_forecasts s LEFT JOIN labeled_forecasts USING (forecast_id))
SELECT * EXCLUDE (band_no), count(top5) OVER earlier AS n_earlier,
       least(greatest(probability + coalesce(sum(top5 - probability) OVER earlier, 0) / (n_earlier + 20), 0), 1)
           AS recalibrated,
       (top5 - probability) ** 2 - (top5 - recalibrated) ** 2 AS error_saved
FROM banded
WINDOW earlier AS (PARTITION BY forecaster, band_no ORDER BY season RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
