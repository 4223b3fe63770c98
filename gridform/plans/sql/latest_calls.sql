SELECT DISTINCT * FROM session_fetches QUALIFY run_id = max(run_id) OVER (PARTITION BY series_id, season)
