-- uses: incidents
SELECT dbt_model_name, failure_category, count(*) OVER alike AS incident_count,
       count(*) FILTER (is_failure) OVER alike AS failure_count,
       min(start_time) OVER alike AS first_seen_at, start_time AS last_seen_at,
       query_id AS latest_query_id, error_message AS latest_error_message,
       fix_suggestion AS latest_fix_suggestion
FROM incidents
WINDOW alike AS (PARTITION BY dbt_model_name, failure_category)
QUALIFY row_number() OVER (alike ORDER BY start_time DESC, query_id) = 1
