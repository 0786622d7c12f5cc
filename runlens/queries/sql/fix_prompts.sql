-- uses: incident_runs
SELECT query_id,
       'Suggest a fix in 2-3 sentences. Name the checks and changes needed, '
           || 'without restating the incident. Incident: ' || incident_description AS long_prompt,
       'Suggest a fix in 2-3 sentences: ' || incident_description AS short_prompt
FROM incident_runs
