-- uses: runs
SELECT * EXCLUDE (logged_at, millis, centi_gb) FROM runs
