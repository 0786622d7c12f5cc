-- uses: model_health
-- `key_rank` breaks the ties of every ranking.
SELECT *,
       row_number() OVER (ORDER BY dbt_model_name, dbt_materialization, warehouse_name) AS key_rank
FROM model_health
