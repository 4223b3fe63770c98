SELECT season, event_name, driver, team, row_index, top5,
       (ntile(3) OVER (PARTITION BY top5 ORDER BY row_index) - 1)::INT AS fold_no
FROM chronological_split
WHERE split_name = 'train'
