-- uses: incident_runs
SELECT query_id, dbt_model_name, dbt_resource_type, dbt_materialization, dbt_invocation_id,
       warehouse_name, warehouse_size, start_time, total_elapsed_seconds, gb_scanned,
       execution_status, error_code, error_message, slow_run_flag, has_spill, had_queue_wait,
       incident_description
FROM incident_runs
