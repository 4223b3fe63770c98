-- The ROC area follows from the rank sum of the positive rows (Mann and Whitney, 1947).
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecaster ORDER BY probability)
              + (count(*) OVER (PARTITION BY forecaster, probability) - 1) / 2 AS mid_rank
    FROM labeled_forecasts)
SELECT forecaster, count(*) AS n_rows, sum(top5)::BIGINT AS n_positive, avg((top5 = predicted)::INT) AS accuracy,
       (sum(mid_rank * top5) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_rows - n_positive), 0)
           AS roc_auc
FROM ranked
GROUP BY forecaster
