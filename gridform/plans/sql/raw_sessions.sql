SELECT 'R' AS session_type, * FROM race_results
UNION ALL BY NAME SELECT 'Q' AS session_type, * FROM quali_results
UNION ALL BY NAME SELECT 'S' AS session_type, * FROM sprint_results
