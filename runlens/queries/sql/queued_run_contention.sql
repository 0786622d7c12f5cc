-- uses: logged_statements, runs
WITH others AS (
    SELECT *, query_id NOT IN (SELECT query_id FROM runs) AS is_foreign FROM logged_statements
), overlapping AS (
    SELECT r.query_id, count(*) AS active, count(*) FILTER (is_foreign) AS of_others
    FROM runs r JOIN others o
      ON o.warehouse_name = r.warehouse_name AND o.query_id <> r.query_id
     AND o.start_time <= r.start_time AND o.end_time > r.start_time
    WHERE r.had_queue_wait GROUP BY 1
)
SELECT query_id, dbt_model_name, warehouse_name, start_time, queued_overload_seconds,
       coalesce(active, 0) AS active_statements, coalesce(of_others, 0) AS active_foreign
FROM runs LEFT JOIN overlapping USING (query_id) WHERE had_queue_wait
