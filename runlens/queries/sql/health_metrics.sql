-- uses: resolved_requests, model_health
SELECT request_id,
       if('dbt_model_name' IN dimensions, dbt_model_name, NULL) AS dbt_model_name,
       if('dbt_materialization' IN dimensions, dbt_materialization, NULL) AS dbt_materialization,
       if('warehouse_name' IN dimensions, warehouse_name, NULL) AS warehouse_name,
       if('is_slowing_down' IN dimensions, is_slowing_down, NULL) AS is_slowing_down,
       measure_name,
       CASE measure_name
            WHEN 'total_runs' THEN sum(total_runs)
            WHEN 'total_failures' THEN sum(total_failures)
            WHEN 'spill_run_count' THEN sum(spill_run_count)
            WHEN 'success_rate_pct' THEN avg(success_rate_pct)
            WHEN 'avg_elapsed_seconds' THEN avg(avg_elapsed_seconds)
            WHEN 'p95_elapsed_seconds' THEN avg(p95_elapsed_seconds)
            WHEN 'avg_gb_scanned' THEN avg(avg_gb_scanned)
            WHEN 'health_score' THEN avg(health_score) END AS measure_value
FROM (SELECT *, unnest(list_distinct(measures)) AS measure_name FROM resolved_requests)
JOIN model_health
  ON filter_field IS NULL OR filter_value = CASE filter_field
         WHEN 'dbt_model_name' THEN dbt_model_name
         WHEN 'dbt_materialization' THEN dbt_materialization
         WHEN 'warehouse_name' THEN warehouse_name
         WHEN 'is_slowing_down' THEN is_slowing_down::VARCHAR END
WHERE mart = 'health'
GROUP BY 1, 2, 3, 4, 5, 6
