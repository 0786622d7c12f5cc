-- uses: runs
-- The runs that are incidents, with their category, their printed facts and their description.
WITH troubled AS (
    SELECT *, lower(left(error_message, 400)) AS head,
           coalesce(dbt_model_name, 'unknown') AS model,
           coalesce(dbt_materialization, 'unknown') AS stored_as,
           coalesce(warehouse_name, 'unknown') AS warehouse,
           coalesce(warehouse_size, 'unknown') AS size,
           round(millis * 0.001, 1)::VARCHAR AS printed_seconds,
           coalesce((centi_gb * 0.01)::VARCHAR, '0') AS printed_gb,
           concat(if(has_spill, 'Spilled. ', ''), if(had_queue_wait, 'Queued. ', '')) AS notes
    FROM runs WHERE is_failure OR millis > 300000 OR has_spill
)
SELECT *,
       CASE WHEN regexp_matches(head,
                     'not authorized|insufficient privileges|access denied|permission denied')
                 THEN 'permission_denied'
            WHEN regexp_matches(head, 'timeout|timed out') THEN 'timeout'
            WHEN regexp_matches(head,
                     'invalid identifier|unknown column|unresolved column|type mismatch')
                 THEN 'schema_drift'
            WHEN regexp_matches(head, 'does not exist|not found') THEN 'missing_object'
            WHEN regexp_matches(head, 'duplicate|constraint|null result')
                 THEN 'data_quality_failure'
            WHEN regexp_matches(head, 'connection|network|socket') THEN 'network_error'
            WHEN regexp_matches(head, 'division by zero|syntax error|ambiguous') THEN 'logic_error'
            WHEN has_spill OR contains(head, 'out of memory') THEN 'warehouse_too_small'
            WHEN had_queue_wait THEN 'warehouse_overloaded'
            WHEN is_failure THEN 'logic_error'
            ELSE 'cost_spike' END AS failure_category,
       CASE WHEN is_failure THEN format(
                'Model {} ({}) failed on {} ({}) after {} s. Code {}: {}. {}Scanned {} GB.',
                model, stored_as, warehouse, size, printed_seconds, coalesce(error_code, 'none'),
                coalesce(left(error_message, 400), 'no message'), notes, printed_gb)
            WHEN millis > 300000 THEN format(
                'Model {} ({}) was {}: {} s on {} ({}). {}Scanned {} GB.',
                model, stored_as, slow_run_flag, printed_seconds, warehouse, size, notes,
                printed_gb)
            ELSE format('Model {} ran unusually.', model) END AS incident_description
FROM troubled
