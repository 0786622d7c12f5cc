-- uses: runs_by_period
SELECT grain, period_start, count(*) AS run_count,
       count(DISTINCT dbt_invocation_id) AS invocations,
       count(DISTINCT dbt_invocation_id) FILTER (is_failure) AS failed_invocations,
       count(DISTINCT dbt_model_name) AS active_nodes
FROM runs_by_period GROUP BY ALL
