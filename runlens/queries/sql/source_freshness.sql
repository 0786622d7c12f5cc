WITH newest(source_name, newest_time) AS (
    SELECT 'query_history', max(start_time) FROM query_history
    UNION ALL SELECT 'order_header', max(order_ts) FROM order_header
)
SELECT *, (epoch_us(TIMESTAMP '2024-03-28 09:00:00') - epoch_us(newest_time)) / 1e6 AS lag_seconds,
       (lag_seconds <= 7200) IS NOT TRUE AS is_stale
FROM newest
