SELECT * EXCLUDE (logged_at) FROM query_history ORDER BY start_time DESC, query_id
