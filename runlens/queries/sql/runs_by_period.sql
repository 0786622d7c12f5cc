-- uses: runs
SELECT *, date_trunc(grain, run_date)::DATE AS period_start
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM runs)
