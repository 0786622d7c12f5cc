-- uses: keyed_health
SELECT dbt_model_name, success_rate_pct, total_runs, total_failures
FROM keyed_health WHERE total_runs >= 5 ORDER BY success_rate_pct, key_rank LIMIT 10
