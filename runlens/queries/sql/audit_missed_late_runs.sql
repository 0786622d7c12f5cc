-- uses: runs
WITH polled AS (
    SELECT *, date_trunc('hour', logged_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS poll_time
    FROM runs
)
SELECT query_id, dbt_model_name, execution_status, start_time, poll_time,
       max(start_time) OVER (ORDER BY poll_time
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
           AS mark_time,
       (epoch_us(mark_time) - epoch_us(start_time)) / 1e6 AS seconds_behind
FROM polled QUALIFY start_time <= mark_time
