SELECT series_id, season, round_no, event_name
FROM clean_race
WHERE season BETWEEN 2018 AND 2025
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY season DESC, round_no DESC, event_name DESC) = 1
