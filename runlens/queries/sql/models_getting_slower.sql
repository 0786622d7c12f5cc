-- uses: keyed_health
SELECT dbt_model_name, avg_elapsed_last_7d, avg_elapsed_last_30d,
       round(change::DECIMAL(30, 9), 1)::DOUBLE AS pct_slower
FROM (SELECT *, if(avg_elapsed_last_30d = 0, NULL, 100 * avg_elapsed_last_7d / avg_elapsed_last_30d)
                    - 100 AS change
      FROM keyed_health)
WHERE is_slowing_down ORDER BY pct_slower DESC NULLS LAST, key_rank
