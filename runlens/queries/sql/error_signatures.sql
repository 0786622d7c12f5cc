-- uses: signed_failures
SELECT signature, count(*) AS failure_count, count(DISTINCT dbt_model_name) AS model_count,
       min(start_time) AS first_seen_at, max(start_time) AS last_seen_at
FROM signed_failures GROUP BY signature
