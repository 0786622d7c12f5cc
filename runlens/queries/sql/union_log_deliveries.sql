SELECT *, 'query_history' AS source_table FROM query_history
UNION ALL BY NAME
SELECT *, 'query_resends' AS source_table FROM query_resends
