SELECT result_id, series_id, season, round_no, event_name, driver, team,
       nullif(quali_pos, 'NaN'::DOUBLE) AS quali_pos,
       list_min([
           epoch_us(TRY_CAST(lap AS INTERVAL)) / 1e6 FOR lap IN [q1, q2, q3]
           IF regexp_full_match(lap, '\d+ days ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
       ]) AS best_quali_s
FROM quali_results
WHERE driver <> '' AND team <> ''
QUALIFY row_number() OVER (PARTITION BY season, event_name, driver, team ORDER BY result_id DESC) = 1
