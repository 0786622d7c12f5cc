-- uses: runs
SELECT warehouse_name, run_hour, count(*) AS run_count,
       count(*) FILTER (is_failure) AS failure_count, count(slow_run_flag) AS slow_count,
       count(*) FILTER (has_spill) AS spill_count,
       count(*) FILTER (had_queue_wait) AS queue_wait_count,
       sum(millis) / 1000 AS elapsed_seconds, sum(centi_gb) / 100 AS gb_scanned
FROM runs GROUP BY ALL
