-- uses: logged_statements, runs
WITH pieces AS (
    SELECT s.query_id, s.warehouse_name, r.dbt_resource_type, r.dbt_model_name,
           day::DATE AS usage_date,
           greatest(s.start_time, day) AS since, least(s.end_time, day + INTERVAL 1 DAY) AS until
    FROM logged_statements s LEFT JOIN runs r USING (query_id),
         unnest(range(date_trunc('day', s.start_time), s.end_time, INTERVAL 1 DAY)) days(day)
    WHERE s.warehouse_name IS NOT NULL AND s.end_time > s.start_time
), slices AS (
    SELECT warehouse_name, usage_date, instant,
           epoch_us(lead(instant) OVER (PARTITION BY warehouse_name, usage_date ORDER BY instant))
               - epoch_us(instant) AS micros
    FROM (SELECT DISTINCT warehouse_name, usage_date, unnest([since, until]) AS instant FROM pieces)
), shares AS (
    SELECT p.*, micros, count(*) OVER (PARTITION BY warehouse_name, instant) AS active
    FROM pieces p JOIN slices USING (warehouse_name, usage_date)
    WHERE instant >= since AND instant < until
)
SELECT warehouse_name, usage_date, dbt_resource_type, dbt_model_name,
       count(DISTINCT query_id) AS statement_count, sum(micros) / 1e6 AS active_seconds,
       sum(micros / active) / 1e6 AS attributed_seconds
FROM shares GROUP BY ALL
