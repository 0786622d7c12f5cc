-- uses: runs
WITH timed AS (
  SELECT dbt_model_name, run_date, total_elapsed_seconds AS seconds,
         round(ln(1 + seconds), 4) AS logarithm, round(pow(ln(1 + seconds), 2), 4) AS square
  FROM runs
  WHERE dbt_resource_type = 'model' AND is_success AND total_elapsed_seconds >= 0
), splits AS (
  SELECT dbt_model_name, slower_since,
         count(*) FILTER (run_date < slower_since) AS runs_before,
         count(*) FILTER (run_date >= slower_since) AS runs_since,
         avg(seconds) FILTER (run_date < slower_since) AS avg_seconds_before,
         avg(seconds) FILTER (run_date >= slower_since) AS avg_seconds_since,
         (avg(logarithm) FILTER (run_date >= slower_since)
            - avg(logarithm) FILTER (run_date < slower_since))
           / nullif(sqrt(greatest(avg(square) - pow(avg(logarithm), 2), 0)
                         * (1 / runs_before + 1 / runs_since)), 0) AS evidence
  FROM timed
  JOIN (SELECT DISTINCT dbt_model_name, run_date AS slower_since FROM timed) USING (dbt_model_name)
  GROUP BY dbt_model_name, slower_since
  HAVING runs_before >= 5 AND runs_since >= 5
)
SELECT *, (avg_seconds_since / nullif(avg_seconds_before, 0) - 1) * 100 AS pct_slower
FROM splits
QUALIFY row_number() OVER (PARTITION BY dbt_model_name ORDER BY evidence DESC, slower_since) = 1
    AND evidence >= 3.5 AND avg_seconds_since > 1.25 * avg_seconds_before
