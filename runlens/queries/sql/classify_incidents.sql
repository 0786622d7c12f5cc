-- uses: incident_runs
SELECT query_id, failure_category FROM incident_runs
