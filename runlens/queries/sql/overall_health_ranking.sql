-- uses: keyed_health
SELECT row_number() OVER (ORDER BY health_score, key_rank) AS position, dbt_model_name,
       health_score, success_rate_pct, avg_elapsed_seconds, total_runs, is_slowing_down
FROM keyed_health ORDER BY position
