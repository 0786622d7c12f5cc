-- uses: runs
WITH RECURSIVE models AS (
    SELECT dbt_invocation_id, dbt_model_name AS model, min(start_time) AS started,
           sum(greatest(millis, 0))::BIGINT AS weight
    FROM runs
    WHERE dbt_resource_type = 'model' AND dbt_invocation_id IS NOT NULL AND model IS NOT NULL
    GROUP BY 1, 2
), chains AS (
    FROM models
    UNION
    SELECT m.dbt_invocation_id, m.model, m.started, c.weight + m.weight
    FROM chains c JOIN model_refs ON parent_name = c.model
    JOIN models m
      ON m.dbt_invocation_id = c.dbt_invocation_id AND m.model = model_name
     AND m.started > c.started
)
SELECT dbt_invocation_id, count(DISTINCT model) AS model_count,
       max(weight) / 1000 AS critical_path_seconds,
       first(model ORDER BY weight DESC, model) AS last_model
FROM chains GROUP BY 1
