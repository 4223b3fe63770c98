WITH teams AS (
    SELECT team, season, round_no, event_name,
           list(event_points) OVER (PARTITION BY team ORDER BY season, round_no, event_name
                                    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS totals
    FROM team_event_totals),
drivers AS (
    SELECT team, season, round_no, event_name, score,
           list(score) OVER (PARTITION BY driver ORDER BY season, round_no, event_name, result_id
                             ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS scores
    FROM scored_weekend),
trials AS (
    SELECT unnest([1, 2, 3, 5, 10]) AS window_length, season, score,
           list_reverse(scores) AS scores, list_reverse(totals) AS totals
    FROM drivers JOIN teams USING (team, season, round_no, event_name)),
errors AS (
    SELECT window_length, season,
           coalesce(list_avg(scores[1:window_length]), list_avg(totals[1:window_length]) / 2, 0) - score AS miss
    FROM trials)
SELECT window_length, season, count(*) AS n_rows, avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rms_error
FROM errors
WHERE season >= 2019
GROUP BY ALL
