-- uses: incidents
WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY dbt_model_name) AS failure_count
    FROM incidents WHERE dbt_resource_type = 'model' AND dbt_model_name IS NOT NULL AND is_failure
)
SELECT dbt_model_name, failure_count,
       (row_number() OVER (ORDER BY start_time DESC, query_id))::INT AS position,
       query_id, start_time, failure_category, error_message, fix_suggestion
FROM failures
WHERE dbt_model_name = (SELECT dbt_model_name FROM failures ORDER BY failure_count DESC, 1 LIMIT 1)
QUALIFY position <= 5
