-- uses: runs
WITH model_runs AS (
    FROM runs WHERE dbt_resource_type = 'model'
), so_far AS (
    SELECT d.*, is_success, has_spill,
           if(d.run_date - r.run_date < 7, millis, NULL) AS week_millis,
           if(d.run_date - r.run_date < 30, millis, NULL) AS month_millis
    FROM (SELECT DISTINCT dbt_model_name, dbt_materialization, warehouse_name, run_date
          FROM model_runs) d
    JOIN model_runs r
      ON r.dbt_model_name IS NOT DISTINCT FROM d.dbt_model_name
     AND r.dbt_materialization IS NOT DISTINCT FROM d.dbt_materialization
     AND r.warehouse_name IS NOT DISTINCT FROM d.warehouse_name
     AND r.run_date <= d.run_date
)
SELECT dbt_model_name, dbt_materialization, warehouse_name, run_date, count(*) AS total_runs,
       ((2000 * count(*) FILTER (is_success) + total_runs) // (2 * total_runs)) / 10
           AS success_rate_pct,
       count(*) FILTER (has_spill) AS spill_run_count,
       avg(week_millis) / 1000 AS avg_elapsed_last_7d,
       avg(month_millis) / 1000 AS avg_elapsed_last_30d,
       (4 * sum(week_millis) * count(month_millis) > 5 * sum(month_millis) * count(week_millis))
           IS TRUE AS is_slowing_down,
       round(success_rate_pct - if(spill_run_count > 0, 10, 0) - if(is_slowing_down, 5, 0), 1)
           AS health_score
FROM so_far GROUP BY 1, 2, 3, 4
