-- uses: runs, restated_runs
FROM restated_runs UNION ALL FROM runs ANTI JOIN restated_runs USING (query_id)
