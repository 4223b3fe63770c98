SELECT 'R' AS session_type, * FROM clean_race
UNION ALL BY NAME SELECT 'Q' AS session_type, * FROM clean_quali
UNION ALL BY NAME SELECT 'S' AS session_type, * FROM clean_sprint
