SELECT *, 'cache' AS origin, season = 2025 AS is_current
FROM season_csv_scan
SEMI JOIN scheduled_seasons USING (series_id, season)
ANTI JOIN seasons_to_load USING (series_id, season)
UNION ALL
SELECT *, 'download', season = 2025
FROM session_ingest SEMI JOIN seasons_to_load USING (series_id, season)
