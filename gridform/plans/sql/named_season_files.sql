SELECT series_id, regexp_extract(file_name, '\d{4}')::INT AS season, upper(file_name[1]) AS session_type, csv_text
FROM season_files
WHERE regexp_full_match(file_name, '(race|quali|sprint)_\d{4}\.csv')
