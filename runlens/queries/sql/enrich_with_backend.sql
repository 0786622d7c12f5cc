-- uses: incident_runs, fix_prompts
SELECT query_id,
       CASE WHEN contains(incident_description, 'timeout') THEN 'timeout'
            WHEN contains(incident_description, 'Spilled.') THEN 'warehouse_too_small'
            WHEN contains(incident_description, 'Queued.') THEN 'warehouse_overloaded'
       END AS failure_category,
       'Review ' || length(short_prompt) || ' characters.' AS fix_suggestion
FROM incident_runs JOIN fix_prompts USING (query_id)
