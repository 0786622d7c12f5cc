-- uses: first_load_runs, stage_order_header
WITH runs AS (FROM first_load_runs), health AS ({{model_health}})
SELECT unnest(['staged_runs', 'run_metrics']) AS table_name, count(*) AS row_count,
       min(start_time) AS oldest_time, max(start_time) AS newest_time
FROM runs
UNION ALL SELECT 'model_health', count(*), min(first_run_at), max(last_run_at) FROM health
UNION ALL SELECT 'staged_franchise', count(*), NULL, NULL FROM franchise
UNION ALL SELECT 'staged_orders', count(*), min(order_ts), max(order_ts) FROM stage_order_header
