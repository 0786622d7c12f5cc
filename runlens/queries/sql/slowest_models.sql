-- uses: keyed_health
SELECT dbt_model_name, avg_elapsed_seconds, p95_elapsed_seconds, total_runs
FROM keyed_health ORDER BY avg_elapsed_seconds DESC NULLS LAST, key_rank LIMIT 10
