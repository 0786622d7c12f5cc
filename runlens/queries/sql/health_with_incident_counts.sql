-- uses: model_health, incident_runs
SELECT h.*,
       (SELECT count(*) FROM incident_runs i
        WHERE i.dbt_resource_type = 'model'
          AND i.dbt_model_name IS NOT DISTINCT FROM h.dbt_model_name
          AND i.dbt_materialization IS NOT DISTINCT FROM h.dbt_materialization
          AND i.warehouse_name IS NOT DISTINCT FROM h.warehouse_name) AS incident_count
FROM model_health h
