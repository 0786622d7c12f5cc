-- uses: incidents
SELECT query_id, format('Incident for {}. {}', model, incident_description) AS draft_summary,
       if(draft_summary IS NULL, NULL, incident_summary) AS incident_summary,
       draft_summary IS NOT NULL AS was_updated
FROM incidents
