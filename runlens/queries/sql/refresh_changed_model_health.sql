-- uses: runs, restated_runs, merged_runs
WITH versions AS (
    FROM restated_runs UNION ALL FROM runs SEMI JOIN restated_runs USING (query_id)
), health AS (
    WITH runs AS (FROM merged_runs) FROM ({{model_health}})
)
SELECT h.*,
       EXISTS (FROM versions v
               WHERE v.dbt_resource_type = 'model'
                 AND v.dbt_model_name IS NOT DISTINCT FROM h.dbt_model_name
                 AND v.dbt_materialization IS NOT DISTINCT FROM h.dbt_materialization
                 AND v.warehouse_name IS NOT DISTINCT FROM h.warehouse_name) AS was_refreshed
FROM health h
