-- uses: run_metrics, overlap_runs
SELECT *, (failure_category IS NOT NULL)::BIGINT AS stored_incidents
FROM run_metrics SEMI JOIN overlap_runs USING (query_id)
