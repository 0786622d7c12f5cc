-- uses: runs
WITH outcomes AS (
    SELECT *, row_number() OVER backwards = 1 AS is_last,
           NOT bool_or(is_success) OVER backwards AS is_open
    FROM runs WHERE dbt_resource_type = 'model' AND (is_failure OR is_success)
    WINDOW backwards AS (PARTITION BY dbt_model_name ORDER BY start_time DESC, query_id DESC)
)
SELECT dbt_model_name, max(start_time) AS last_run_at,
       max(execution_status) FILTER (is_last) AS last_status,
       max(start_time) FILTER (is_success) AS last_success_at,
       count(*) FILTER (is_open) AS open_failures,
       min(start_time) FILTER (is_open) AS failing_since,
       open_failures >= 3 AS is_alerting
FROM outcomes GROUP BY dbt_model_name
