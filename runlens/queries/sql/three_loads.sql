-- Three loads of `runs`. Each takes what it can see after its mark less `overlap`, or the
-- lookback while there is no mark.
WITH first_load AS (
    SELECT * FROM runs
    WHERE logged_at <= TIMESTAMP '2024-01-01'
      AND start_time >= TIMESTAMP '2024-01-01' - INTERVAL 30 DAY
), second_load AS (
    FROM first_load UNION
    SELECT * FROM runs
    WHERE logged_at <= TIMESTAMP '2024-03-01'
      AND coalesce(start_time > (SELECT max(start_time) FROM first_load) - (FROM overlap),
                   start_time >= TIMESTAMP '2024-03-01' - INTERVAL 30 DAY)
)
FROM second_load UNION
SELECT * FROM runs
WHERE logged_at <= TIMESTAMP '2024-03-28 09:00:00'
  AND coalesce(start_time > (SELECT max(start_time) FROM second_load) - (FROM overlap),
               start_time >= TIMESTAMP '2024-03-28 09:00:00' - INTERVAL 30 DAY)
