-- uses: incident_runs
SELECT failure_category, count(*) AS "count"
FROM incident_runs WHERE is_failure GROUP BY ALL ORDER BY 2 DESC, 1
