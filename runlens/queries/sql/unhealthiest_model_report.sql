-- uses: keyed_health, incidents
SELECT h.dbt_model_name, h.dbt_materialization, h.warehouse_name, health_score, success_rate_pct,
       total_runs, spill_run_count, is_slowing_down,
       if(query_id IS NULL, NULL, row_number() OVER (ORDER BY start_time DESC, query_id))::INT
           AS position,
       query_id, start_time, execution_status, failure_category, error_message, fix_suggestion
FROM (FROM keyed_health ORDER BY health_score, key_rank LIMIT 1) h
LEFT JOIN incidents i
  ON i.dbt_resource_type = 'model'
 AND i.dbt_model_name IS NOT DISTINCT FROM h.dbt_model_name
 AND i.dbt_materialization IS NOT DISTINCT FROM h.dbt_materialization
 AND i.warehouse_name IS NOT DISTINCT FROM h.warehouse_name
ORDER BY position LIMIT 5
