-- uses: runs, model_health, stage_order_header
WITH tested(table_name, column_name, "values") AS (
    SELECT 'staged_runs', 'query_id', list(query_id) FROM runs
    UNION ALL SELECT 'model_health', 'dbt_model_name', list(dbt_model_name) FROM model_health
    UNION ALL SELECT 'staged_franchise', 'franchise_id', list(franchise_id::VARCHAR) FROM franchise
    UNION ALL SELECT 'staged_orders', 'order_id', list(order_id::VARCHAR) FROM stage_order_header
), counts AS (
    SELECT table_name, item, count(*) AS n
    FROM (SELECT table_name, unnest("values") AS item FROM tested) GROUP BY ALL
)
SELECT table_name, column_name, test_name,
       if(test_name = 'unique', count(item) FILTER (n > 1),
          coalesce(sum(n) FILTER (item IS NULL), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT table_name, column_name, unnest(['unique', 'not_null']) AS test_name FROM tested)
LEFT JOIN counts USING (table_name)
GROUP BY 1, 2, 3
