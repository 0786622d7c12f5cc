-- uses: first_load_runs
WITH runs AS (FROM first_load_runs) {{stage_query_history}}
