-- uses: incremental_runs
WITH runs AS (FROM incremental_runs) {{stage_query_history}}
