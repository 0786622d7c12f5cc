-- uses: keyed_health
SELECT dbt_model_name, avg_gb_scanned, total_gb_scanned, total_runs
FROM keyed_health ORDER BY total_gb_scanned DESC NULLS LAST, key_rank LIMIT 10
