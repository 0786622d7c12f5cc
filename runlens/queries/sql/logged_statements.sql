SELECT DISTINCT * FROM query_history
