-- uses: resolved_requests, run_metrics
SELECT request_id,
       if('dbt_model_name' IN dimensions, dbt_model_name, NULL) AS dbt_model_name,
       if('execution_status' IN dimensions, execution_status, NULL) AS execution_status,
       if('failure_category' IN dimensions, failure_category, NULL) AS failure_category,
       if('run_date' IN dimensions, run_date, NULL) AS run_date,
       if('warehouse_name' IN dimensions, warehouse_name, NULL) AS warehouse_name,
       measure_name,
       CASE measure_name
            WHEN 'total_elapsed_seconds' THEN avg(total_elapsed_seconds)
            WHEN 'gb_scanned' THEN sum(gb_scanned)
            WHEN 'failure_count' THEN count(*) FILTER (is_failure) END AS measure_value
FROM (SELECT *, unnest(list_distinct(measures)) AS measure_name FROM resolved_requests)
JOIN run_metrics
  ON filter_field IS NULL OR filter_value = CASE filter_field
         WHEN 'dbt_model_name' THEN dbt_model_name
         WHEN 'execution_status' THEN execution_status
         WHEN 'failure_category' THEN failure_category
         WHEN 'run_date' THEN run_date::VARCHAR
         WHEN 'warehouse_name' THEN warehouse_name END
WHERE mart = 'runs'
GROUP BY 1, 2, 3, 4, 5, 6, 7
