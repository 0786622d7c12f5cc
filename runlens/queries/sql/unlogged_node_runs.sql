-- uses: runs
SELECT n.*,
       EXISTS (FROM runs WHERE dbt_invocation_id = n.invocation_id AND is_failure)
           AS invocation_has_failure
FROM node_runs n
ANTI JOIN runs ON dbt_invocation_id = invocation_id AND dbt_model_name = node_name
              AND dbt_resource_type = resource_type
WHERE resource_type IN ('model', 'test', 'seed', 'snapshot')
