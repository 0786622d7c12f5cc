-- uses: run_metrics
WITH outcomes AS (
    SELECT *, first_value(if(is_success, query_id, NULL) IGNORE NULLS) OVER ahead AS closed_by,
           first_value(if(is_success, start_time, NULL) IGNORE NULLS) OVER ahead AS recovered_at
    FROM run_metrics WHERE is_failure OR is_success
    WINDOW ahead AS (PARTITION BY dbt_model_name, dbt_resource_type ORDER BY start_time, query_id
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT first(query_id ORDER BY start_time, query_id) AS first_query_id,
       dbt_model_name, dbt_resource_type, min(start_time) AS started_at,
       first(failure_category ORDER BY start_time, query_id) AS failure_category,
       count(*) AS failure_count, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM outcomes WHERE is_failure
GROUP BY dbt_model_name, dbt_resource_type, closed_by, recovered_at
