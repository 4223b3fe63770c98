WITH classes AS (
    SELECT forecaster, label,
           coalesce(avg((top5 = label)::INT) FILTER (predicted = label), 0) AS p,
           coalesce(avg((predicted = label)::INT) FILTER (top5 = label), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (top5 = label) AS n
    FROM (SELECT *, unnest([0, 1]) AS label FROM labeled_forecasts)
    GROUP BY forecaster, label)
SELECT forecaster, label::VARCHAR AS report_row, p AS precision_score, r AS recall_score, f AS f_score, n AS support
FROM classes
UNION ALL
SELECT forecaster, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY forecaster
