-- uses: runs, classify_incidents
SELECT dbt_invocation_id, count(*) AS run_count, count(*) FILTER (is_failure) AS failure_count,
       count(DISTINCT dbt_model_name) AS node_count,
       min(start_time) AS started_at, max(end_time) AS ended_at,
       sum(millis) / 1000 AS elapsed_seconds, sum(centi_gb) / 100 AS gb_scanned,
       first(dbt_model_name ORDER BY start_time, query_id) FILTER (is_failure) AS first_failed_node,
       first(failure_category ORDER BY start_time, query_id) FILTER (is_failure)
           AS first_failure_category
FROM runs LEFT JOIN classify_incidents USING (query_id)
WHERE dbt_invocation_id IS NOT NULL GROUP BY 1
