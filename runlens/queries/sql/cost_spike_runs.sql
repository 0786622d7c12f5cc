-- uses: runs
SELECT query_id, dbt_model_name, start_time, is_full_refresh, bytes_scanned,
       median(bytes_scanned::DOUBLE) OVER earlier AS baseline_bytes,
       bytes_scanned / baseline_bytes AS spike_ratio
FROM runs
WHERE dbt_resource_type = 'model' AND dbt_model_name IS NOT NULL
  AND is_success AND bytes_scanned > 0
WINDOW earlier AS (PARTITION BY dbt_model_name ORDER BY start_time, query_id
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND bytes_scanned > 3 * baseline_bytes
