SELECT node_run_id,
       json_object('app', 'dbt', 'node_name', node_name, 'node_resource_type', resource_type,
                   'invocation_id', invocation_id)::VARCHAR AS query_tag
FROM node_runs
