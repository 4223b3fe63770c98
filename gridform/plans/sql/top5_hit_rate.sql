WITH judged AS (
    SELECT forecaster, season, event_name, count(*) AS picks, count(*) FILTER (finish_pos <= 5) AS hits
    FROM predicted_top5
    SEMI JOIN (FROM clean_race WHERE finish_pos IS NOT NULL) USING (season, event_name)
    LEFT JOIN clean_race USING (season, event_name, driver, team)
    GROUP BY ALL)
SELECT forecaster, season, count(*) AS n_events, sum(picks)::BIGINT AS n_picks, sum(hits)::BIGINT AS n_hits,
       n_hits / n_picks AS hit_rate, count(*) FILTER (hits = 5) AS perfect_events
FROM judged
GROUP BY forecaster, season
