SELECT series_id, season,
       count(*) FILTER (file_name = 'race_' || season || '.csv') > 0 AS has_race,
       count(*) FILTER (file_name = 'quali_' || season || '.csv') > 0 AS has_quali,
       count(*) FILTER (file_name = 'sprint_' || season || '.csv') > 0 AS has_sprint
FROM scheduled_seasons LEFT JOIN season_files USING (series_id)
GROUP BY series_id, season
HAVING NOT (has_race AND has_quali AND (has_sprint OR season < 2024))
