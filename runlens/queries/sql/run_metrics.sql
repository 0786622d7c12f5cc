-- uses: runs, classify_incidents
SELECT query_id, dbt_model_name, dbt_resource_type, dbt_materialization, dbt_invocation_id,
       warehouse_name, warehouse_size, execution_status, error_message, start_time, run_date,
       total_elapsed_seconds, compilation_seconds, execution_seconds, gb_scanned,
       bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage, slow_run_flag, has_spill,
       had_queue_wait, is_failure, is_success, failure_category
FROM runs LEFT JOIN classify_incidents USING (query_id)
