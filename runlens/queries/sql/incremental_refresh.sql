-- uses: overlap_runs
WITH runs AS (FROM overlap_runs),
     model_health AS ({{model_health}}),
     incident_runs AS ({{incident_runs}})
{{health_with_incident_counts}}
