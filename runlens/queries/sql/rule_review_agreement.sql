-- uses: reviewed_categories, incident_runs
SELECT reviewed_category, failure_category, count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_category) AS share_of_reviewed
FROM incident_runs JOIN reviewed_categories USING (query_id) GROUP BY 1, 2
