SELECT * FROM live_session_results
