-- uses: logged_statements
SELECT query_id, start_time,
       [reason FOR reason IN [
            if(execution_status IN ('SUCCESS', 'FAIL', 'INCIDENT'), NULL, 'bad_status'),
            if(end_time < start_time, 'ends_before_start', NULL),
            if(list_min([total_elapsed_time, compilation_time, execution_time, queued_overload_time,
                         bytes_scanned, bytes_written, partitions_scanned, partitions_total,
                         rows_produced, bytes_spilled_to_local_storage,
                         bytes_spilled_to_remote_storage]) < 0, 'negative_metric', NULL),
            if(total_elapsed_time IS NULL OR end_time IS NULL, 'no_duration', NULL),
            if(partitions_scanned > partitions_total, 'too_many_partitions', NULL)]
        IF reason IS NOT NULL] AS reasons
FROM logged_statements WHERE len(reasons) > 0
