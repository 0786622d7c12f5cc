-- uses: runs
WITH marked AS (
    SELECT *,
           (start_time <= lag(start_time) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM runs WHERE is_failure
    WINDOW in_order AS (PARTITION BY warehouse_name ORDER BY start_time, query_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY warehouse_name ORDER BY start_time, query_id)
           AS burst
    FROM marked
)
SELECT warehouse_name, min(start_time) AS first_failure_at, max(start_time) AS last_failure_at,
       count(*) AS failure_count, count(DISTINCT dbt_model_name) AS model_count
FROM numbered GROUP BY warehouse_name, burst
