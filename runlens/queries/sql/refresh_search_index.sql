-- uses: merged_runs
WITH runs AS (FROM merged_runs),
     incident_runs AS ({{incident_runs}}),
     incidents AS ({{incidents}}),
     corpus AS ({{documents_by_summary}})
FROM ({{index_entries}})
