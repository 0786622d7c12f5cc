WITH logged_statements AS (SELECT DISTINCT * FROM query_resends),
     tagged_statements AS ({{tagged_statements}})
FROM ({{runs}})
QUALIFY logged_at = max(logged_at) OVER (PARTITION BY query_id)
