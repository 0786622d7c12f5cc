-- uses: signed_failures
WITH notes AS (
    FROM incident_reviews WHERE fix_note IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), fixes AS (
    SELECT dbt_model_name, signature, reviewed_at AS fixed_at, fix_note
    FROM signed_failures JOIN notes USING (query_id)
    QUALIFY row_number() OVER (PARTITION BY dbt_model_name, signature
                               ORDER BY reviewed_at DESC, fix_note DESC) = 1
)
SELECT x.*, count(*) AS failures_since, min(start_time) AS came_back_at,
       max(start_time) AS last_failure_at
FROM fixes x JOIN signed_failures f
  ON f.dbt_model_name IS NOT DISTINCT FROM x.dbt_model_name AND f.signature = x.signature
 AND f.start_time > x.fixed_at
GROUP BY ALL
