-- Every line after a file's header, split into fields, and whether it fits that header.
WITH texts AS (
    SELECT series_id, season, session_type,
           [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM named_season_files),
numbered AS (
    SELECT series_id, season, session_type, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM texts),
split AS (
    SELECT * EXCLUDE (line),
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM numbered)
SELECT series_id, season, session_type, l.line_no, l.fields, h.fields AS headings,
       (len(l.fields) = len(h.fields)) IS TRUE AS fits
FROM split l JOIN split h USING (series_id, season, session_type)
WHERE h.line_no = 1 AND l.line_no > 1
