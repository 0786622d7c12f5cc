-- uses: runs
SELECT warehouse_name, warehouse_size, count(*) AS run_count,
       count(*) FILTER (has_spill) / count(*) AS spill_share,
       count(*) FILTER (had_queue_wait) / count(*) AS queue_wait_share,
       sum(queued_overload_seconds) AS queued_seconds, sum(centi_gb) / 100 AS gb_scanned,
       quantile_cont(total_elapsed_seconds, 0.95) AS p95_elapsed_seconds,
       sum(partitions_scanned) FILTER (partitions_total IS NOT NULL)
           / nullif(sum(partitions_total) FILTER (partitions_scanned IS NOT NULL), 0)
           AS partition_scan_share
FROM runs GROUP BY 1, 2
