-- uses: overlap_runs
WITH runs AS (FROM overlap_runs) {{stage_query_history}}
