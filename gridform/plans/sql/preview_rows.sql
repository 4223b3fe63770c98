SELECT session_type,
       (row_number() OVER (PARTITION BY session_type, season ORDER BY round_no, event_name, result_id))::INT AS row_no,
       * EXCLUDE (session_type)
FROM clean_sessions
QUALIFY row_no <= 20
