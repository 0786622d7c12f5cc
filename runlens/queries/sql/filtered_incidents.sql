-- uses: incidents
SELECT r.request_id, i.*,
       coalesce(r.dbt_model_name, r.failure_category, r.warehouse_name, r.warehouse_size,
                r.execution_status, r.since_time::VARCHAR, r.until_time::VARCHAR) IS NOT NULL
           AS has_filter
FROM search_requests r JOIN incidents i
  ON (r.dbt_model_name IS NULL OR r.dbt_model_name = i.dbt_model_name)
 AND (r.failure_category IS NULL OR r.failure_category = i.failure_category)
 AND (r.warehouse_name IS NULL OR r.warehouse_name = i.warehouse_name)
 AND (r.warehouse_size IS NULL OR r.warehouse_size = i.warehouse_size)
 AND (r.execution_status IS NULL OR r.execution_status = i.execution_status)
 AND (r.since_time IS NULL OR r.since_time <= i.start_time)
 AND (r.until_time IS NULL OR r.until_time > i.start_time)
