-- uses: runs
SELECT * FROM runs WHERE start_time >= TIMESTAMP '2024-03-28 09:00:00' - INTERVAL 30 DAY
