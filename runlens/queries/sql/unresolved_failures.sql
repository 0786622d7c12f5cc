-- uses: runs, incidents
SELECT query_id, dbt_model_name, dbt_resource_type, start_time, failure_category, error_message,
       fix_suggestion
FROM incidents i
WHERE is_failure AND run_date >= DATE '2024-03-21'
  AND NOT EXISTS (FROM runs r
                  WHERE r.is_success AND r.start_time > i.start_time
                    AND r.dbt_model_name IS NOT DISTINCT FROM i.dbt_model_name
                    AND r.dbt_resource_type = i.dbt_resource_type)
