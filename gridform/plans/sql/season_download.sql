WITH runs AS (
    SELECT series_id, season, run_id,
           coalesce(sum(len(entries)) FILTER (error_text IS NULL AND session_type = 'R'), 0)::BIGINT AS race_rows,
           coalesce(sum(len(entries)) FILTER (error_text IS NULL AND session_type = 'Q'), 0)::BIGINT AS quali_rows,
           coalesce(sum(len(entries)) FILTER (error_text IS NULL AND session_type = 'S'), 0)::BIGINT AS sprint_rows,
           count(error_text) AS failed_calls,
           bool_or(contains(error_text, 'calls/h') OR contains(lower(error_text), 'limit')) AS limited
    FROM latest_calls GROUP BY ALL)
SELECT series_id, season, run_id,
       CASE WHEN limited THEN 'stopped' WHEN race_rows > 0 AND quali_rows > 0 THEN 'saved' ELSE 'incomplete' END
           AS outcome,
       race_rows, quali_rows, sprint_rows, failed_calls,
       CASE WHEN outcome = 'saved' THEN race_rows + quali_rows + sprint_rows ELSE 0 END AS rows_written
FROM runs
