-- uses: runs
WITH months AS (
    SELECT dbt_model_name, date_trunc('month', run_date)::DATE AS run_month, count(*) AS run_count,
           avg(millis) / 1000 AS avg_elapsed_seconds
    FROM runs WHERE dbt_resource_type = 'model' GROUP BY ALL
)
SELECT m.*, p.avg_elapsed_seconds AS previous_avg_seconds,
       100 * m.avg_elapsed_seconds / nullif(previous_avg_seconds, 0) - 100 AS pct_change
FROM months m LEFT JOIN months p
  ON p.dbt_model_name IS NOT DISTINCT FROM m.dbt_model_name
 AND p.run_month = m.run_month - INTERVAL 1 MONTH
