-- uses: tagged_statements
-- The staged columns, then the time of delivery and the exact integers behind two of the doubles.
SELECT * EXCLUDE (total_elapsed_time, compilation_time, execution_time, queued_overload_time, tag),
       total_elapsed_time AS millis,
       (sign(bytes_scanned) * ((abs(bytes_scanned)::HUGEINT * 100 + (1 << 29)) // (1 << 30)))
           ::BIGINT AS centi_gb,
       millis / 1000 AS total_elapsed_seconds,
       compilation_time / 1000 AS compilation_seconds,
       execution_time / 1000 AS execution_seconds,
       queued_overload_time / 1000 AS queued_overload_seconds,
       tag ->> 'node_name' AS dbt_model_name,
       tag ->> 'node_id' AS dbt_node_id,
       tag ->> 'invocation_id' AS dbt_invocation_id,
       tag ->> 'node_resource_type' AS dbt_resource_type,
       tag ->> 'materialized' AS dbt_materialization,
       tag ->> 'target_name' AS dbt_target,
       tag ->> 'project_name' AS dbt_project_name,
       tag ->> 'dbt_version' AS dbt_version,
       CASE tag ->> 'full_refresh' WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_full_refresh,
       execution_status = 'FAIL' AS is_failure,
       execution_status = 'SUCCESS' AS is_success,
       CASE WHEN millis > 600000 THEN 'critical_slow' WHEN millis > 300000 THEN 'slow' END
           AS slow_run_flag,
       centi_gb / 100 AS gb_scanned,
       bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0 AS has_spill,
       queued_overload_time > 30000 AS had_queue_wait,
       start_time::DATE AS run_date,
       time_bucket(INTERVAL 1 HOUR, start_time) AS run_hour
FROM tagged_statements
WHERE (tag ->> 'app') = 'dbt' AND dbt_resource_type IN ('model', 'test', 'seed', 'snapshot')
