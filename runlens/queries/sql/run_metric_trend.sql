-- uses: runs_by_period
SELECT grain, period_start, count(*) AS run_count, count(*) FILTER (is_failure) AS failure_count,
       avg(millis) / 1000 AS avg_elapsed_seconds, sum(centi_gb) / 100 AS gb_scanned
FROM runs_by_period GROUP BY ALL
