-- uses: runs
SELECT dbt_model_name, count(*) AS failure_count
FROM runs WHERE is_failure AND run_date >= DATE '2024-03-21'
GROUP BY ALL ORDER BY failure_count DESC, dbt_model_name NULLS LAST
