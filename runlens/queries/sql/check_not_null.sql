-- uses: runs
SELECT 'dbt_model_name' AS column_name, query_id, start_time FROM runs WHERE dbt_model_name IS NULL
UNION ALL SELECT 'warehouse_name', query_id, start_time FROM runs WHERE warehouse_name IS NULL
UNION ALL SELECT 'execution_status', query_id, start_time FROM runs WHERE execution_status IS NULL
UNION ALL SELECT 'total_elapsed_seconds', query_id, start_time FROM runs WHERE millis IS NULL
