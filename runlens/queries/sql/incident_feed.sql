-- uses: incidents
SELECT query_id, dbt_model_name, warehouse_name, start_time, execution_status, incident_description,
       failure_category, fix_suggestion
FROM incidents
