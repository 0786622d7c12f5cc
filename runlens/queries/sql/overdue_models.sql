-- uses: runs
WITH pauses AS (
  SELECT dbt_model_name, run_date, start_time,
         lag(start_time) OVER (PARTITION BY dbt_model_name ORDER BY start_time) AS previous
  FROM runs
  WHERE dbt_resource_type = 'model' AND dbt_model_name IS NOT NULL
    AND start_time <= TIMESTAMP '2024-03-28 09:00'
)
SELECT dbt_model_name, count(DISTINCT run_date) AS active_days, max(start_time) AS last_run_at,
       max(epoch(start_time - previous)) FILTER (previous < run_date) AS longest_pause_seconds,
       epoch(TIMESTAMP '2024-03-28 09:00' - last_run_at) AS silent_seconds
FROM pauses
GROUP BY dbt_model_name
HAVING active_days >= 5 AND silent_seconds > greatest(longest_pause_seconds, 86400)
