-- uses: merged_runs
WITH runs AS (FROM merged_runs) {{stage_query_history}}
