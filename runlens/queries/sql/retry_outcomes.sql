-- uses: runs
WITH failures AS (
    SELECT *, EXISTS (FROM runs s
                      WHERE s.is_success AND s.start_time > f.start_time
                        AND s.dbt_invocation_id = f.dbt_invocation_id
                        AND s.dbt_resource_type = f.dbt_resource_type
                        AND s.dbt_model_name IS NOT DISTINCT FROM f.dbt_model_name
                        AND s.query_type IS NOT DISTINCT FROM f.query_type) AS was_put_right
    FROM runs f WHERE is_failure AND dbt_invocation_id IS NOT NULL
)
SELECT dbt_model_name, dbt_resource_type, count(DISTINCT dbt_invocation_id) AS failed_invocations,
       failed_invocations - count(DISTINCT dbt_invocation_id) FILTER (NOT was_put_right)
           AS recovered_invocations,
       recovered_invocations / failed_invocations AS recovery_share,
       sum(millis) / 1000 AS failed_seconds
FROM failures GROUP BY 1, 2
