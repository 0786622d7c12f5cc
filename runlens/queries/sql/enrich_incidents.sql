-- uses: incidents, incident_input_view
SELECT incident_id, v.* EXCLUDE (incident_description),
       failure_category, fix_suggestion, incident_summary, enriched_at
FROM incident_input_view v JOIN incidents i ON i.query_id = v.query_id
