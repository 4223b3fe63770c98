SELECT result_id, season, event_name, driver, team,
       row_number() OVER (ORDER BY season, round_no, event_name, result_id) AS row_index,
       CASE WHEN row_index > count(*) OVER () - (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS split_name,
       CASE WHEN finish_pos <= 5 THEN 1 ELSE 0 END AS top5
FROM clean_race
WHERE season BETWEEN 2019 AND 2025
