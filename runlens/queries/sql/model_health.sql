-- uses: runs
WITH aged AS (
    SELECT *, if(start_time >= TIMESTAMP '2024-03-21 09:00:00', millis, NULL) AS week_millis,
           if(start_time >= TIMESTAMP '2024-02-27 09:00:00', millis, NULL) AS month_millis
    FROM runs WHERE dbt_resource_type = 'model'
)
SELECT dbt_model_name, dbt_materialization, warehouse_name,
       count(*) AS total_runs,
       count(*) FILTER (is_failure) AS total_failures,
       count(*) FILTER (is_success) AS total_successes,
       ((2000 * total_successes + total_runs) // (2 * total_runs)) / 10 AS success_rate_pct,
       sum(millis) / (1000 * count(millis)) AS avg_elapsed_seconds,
       max(millis) / 1000 AS max_elapsed_seconds,
       min(millis) / 1000 AS min_elapsed_seconds,
       quantile_cont(millis / 1000, 0.95) AS p95_elapsed_seconds,
       sum(centi_gb) / (100 * count(centi_gb)) AS avg_gb_scanned,
       sum(centi_gb) / 100 AS total_gb_scanned,
       count(*) FILTER (has_spill) AS spill_run_count,
       count(*) FILTER (had_queue_wait) AS queue_wait_count,
       max(start_time) AS last_run_at,
       min(start_time) AS first_run_at,
       sum(week_millis) / (1000 * count(week_millis)) AS avg_elapsed_last_7d,
       sum(month_millis) / (1000 * count(month_millis)) AS avg_elapsed_last_30d,
       (4 * sum(week_millis) * count(month_millis) > 5 * sum(month_millis) * count(week_millis))
           IS TRUE AS is_slowing_down,
       round(success_rate_pct - if(spill_run_count > 0, 10, 0) - if(is_slowing_down, 5, 0), 1)
           AS health_score
FROM aged
GROUP BY dbt_model_name, dbt_materialization, warehouse_name
