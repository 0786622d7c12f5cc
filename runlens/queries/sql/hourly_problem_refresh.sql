-- uses: runs, incidents
WITH problems AS (
    FROM runs WHERE is_failure OR millis > 300000
), first_load AS (
    FROM runs
    WHERE logged_at <= TIMESTAMP '2024-01-01'
      AND start_time >= TIMESTAMP '2024-01-01' - INTERVAL 30 DAY
), first_firing AS (
    FROM first_load UNION ALL
    FROM problems
    WHERE logged_at <= TIMESTAMP '2024-03-01'
      AND coalesce(start_time > (SELECT max(start_time) FROM first_load),
                   start_time >= TIMESTAMP '2024-03-01' - INTERVAL 30 DAY)
), staged AS (
    SELECT *, TIMESTAMP '2024-03-01' AS fired_at FROM first_firing UNION ALL
    SELECT *, TIMESTAMP '2024-03-28 09:00:00' AS fired_at FROM problems
    WHERE logged_at <= fired_at
      AND coalesce(start_time > (SELECT max(start_time) FROM first_firing),
                   start_time >= fired_at - INTERVAL 30 DAY)
)
SELECT s.query_id, s.start_time, s.execution_status, s.slow_run_flag, failure_category,
       fix_suggestion, incident_description AS incident_summary,
       if(i.query_id IS NULL, NULL, fired_at) AS enriched_at
FROM staged s LEFT JOIN incidents i ON i.query_id = s.query_id
