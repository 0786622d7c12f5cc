-- uses: filtered_incidents
SELECT request_id, query_id, dbt_model_name, start_time, execution_status, failure_category,
       error_message, fix_suggestion
FROM filtered_incidents WHERE has_filter
