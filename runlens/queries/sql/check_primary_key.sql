-- uses: incidents, run_metrics, model_health
WITH keys(table_name, key_column, key_value) AS (
    SELECT 'incidents', 'incident_id', incident_id::VARCHAR FROM incidents
    UNION ALL SELECT 'run_metrics', 'query_id', query_id FROM run_metrics
    UNION ALL SELECT 'model_health', 'dbt_model_name', dbt_model_name FROM model_health
)
SELECT *, if(key_value IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count
FROM keys GROUP BY 1, 2, 3 HAVING key_value IS NULL OR row_count > 1
