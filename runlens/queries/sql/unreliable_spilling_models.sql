-- uses: model_health, incidents
SELECT dbt_model_name, dbt_materialization, warehouse_name, success_rate_pct, total_runs,
       spill_run_count,
       (SELECT coalesce(list_sort(list_distinct(list(fix_suggestion))), []) FROM incidents i
        WHERE i.dbt_resource_type = 'model' AND i.has_spill
          AND i.dbt_model_name IS NOT DISTINCT FROM h.dbt_model_name
          AND i.dbt_materialization IS NOT DISTINCT FROM h.dbt_materialization
          AND i.warehouse_name IS NOT DISTINCT FROM h.warehouse_name) AS fix_suggestions
FROM model_health h WHERE success_rate_pct < 90 AND spill_run_count > 0
