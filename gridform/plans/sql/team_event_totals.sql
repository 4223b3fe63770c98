SELECT team, season, round_no, event_name, count(*) AS n_cars, sum(score) AS event_points, avg(place) AS mean_pos
FROM scored_weekend
GROUP BY ALL
