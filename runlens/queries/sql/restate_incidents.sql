-- uses: incidents, merged_runs
WITH restated AS (
    WITH runs AS (FROM merged_runs),
         incident_runs AS ({{incident_runs}}),
         incidents AS ({{incidents}}),
         incident_input_view AS ({{incident_input_view}})
    {{enrich_incidents}}
)
SELECT r.* REPLACE (
    coalesce(i.incident_id,
             (SELECT count(*) FROM incidents)
                 + row_number() OVER (PARTITION BY i.incident_id ORDER BY r.start_time, r.query_id))
        AS incident_id)
FROM restated r LEFT JOIN incidents i ON i.query_id = r.query_id
