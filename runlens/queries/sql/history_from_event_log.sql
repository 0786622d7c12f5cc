WITH events AS (
    SELECT DISTINCT app_id, line_no, CASE WHEN json_valid(line_text) THEN line_text END AS body
    FROM spark_event_lines
), edges AS (
    SELECT app_id, (body ->> 'executionId')::BIGINT AS execution, body,
           (body ->> 'Event') LIKE '%Start' AS is_start, (body ->> 'time')::BIGINT AS millis
    FROM events
    WHERE (body ->> 'Event') IN (
        'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart',
        'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd')
    QUALIFY row_number() OVER (PARTITION BY app_id, execution, is_start ORDER BY line_no) = 1
), listed_stages AS (
    SELECT app_id, line_no, (body ->> 'Job ID')::BIGINT AS job,
           (body ->> '$.Properties."spark.sql.execution.id"')::BIGINT AS execution,
           unnest((body -> 'Stage IDs')::BIGINT[]) AS stage
    FROM events WHERE (body ->> 'Event') = 'SparkListenerJobStart'
), owners AS (
    SELECT * FROM listed_stages
    QUALIFY row_number() OVER (PARTITION BY app_id, stage ORDER BY job, line_no) = 1
), tasks AS (
    SELECT app_id, (body ->> 'Stage ID')::BIGINT AS stage, body -> 'Task Metrics' AS metrics
    FROM events WHERE (body ->> 'Event') = 'SparkListenerTaskEnd'
), work AS (
    SELECT app_id, execution,
           sum((metrics ->> '$."Input Metrics"."Bytes Read"')::BIGINT) AS bytes_in,
           sum((metrics ->> '$."Output Metrics"."Bytes Written"')::BIGINT) AS bytes_out,
           sum((metrics ->> '$."Output Metrics"."Records Written"')::BIGINT) AS rows_out,
           sum((metrics ->> 'Disk Bytes Spilled')::BIGINT) AS spilled
    FROM tasks JOIN owners USING (app_id, stage) GROUP BY ALL
)
SELECT s.app_id || ':' || s.execution AS query_id,
       NULL::VARCHAR AS query_text, NULL::VARCHAR AS query_type,
       s.body ->> 'description' AS query_tag,
       NULL::VARCHAR AS database_name, NULL::VARCHAR AS schema_name,
       NULL::VARCHAR AS user_name, NULL::VARCHAR AS role_name,
       NULL::VARCHAR AS warehouse_name, NULL::VARCHAR AS warehouse_size,
       CASE WHEN (e.body ->> 'errorMessage') <> '' THEN 'FAIL'
            WHEN e.body IS NOT NULL THEN 'SUCCESS' END AS execution_status,
       NULL::VARCHAR AS error_code, nullif(e.body ->> 'errorMessage', '') AS error_message,
       epoch_ms(s.millis) AS start_time, epoch_ms(e.millis) AS end_time,
       e.millis - s.millis AS total_elapsed_time,
       NULL::BIGINT AS compilation_time, NULL::BIGINT AS execution_time,
       NULL::BIGINT AS queued_overload_time,
       coalesce(bytes_in, 0)::BIGINT AS bytes_scanned,
       coalesce(bytes_out, 0)::BIGINT AS bytes_written,
       NULL::BIGINT AS partitions_scanned, NULL::BIGINT AS partitions_total,
       coalesce(rows_out, 0)::BIGINT AS rows_produced,
       coalesce(spilled, 0)::BIGINT AS bytes_spilled_to_local_storage,
       0::BIGINT AS bytes_spilled_to_remote_storage
FROM edges s
LEFT JOIN edges e ON e.app_id = s.app_id AND e.execution = s.execution AND NOT e.is_start
LEFT JOIN work w ON w.app_id = s.app_id AND w.execution = s.execution
WHERE s.is_start
