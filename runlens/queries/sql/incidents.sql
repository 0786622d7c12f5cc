-- uses: incident_runs
SELECT i.*,
       trim(replace(replace(advice, '{model}', model), '{warehouse}', warehouse), ' ')
           AS fix_suggestion,
       format('Model: {}. Category: {}. Warehouse: {} ({}). Duration: {} seconds. '
                  || 'Data scanned: {} GB. Fix: {}',
              model, i.failure_category, warehouse, size, printed_seconds, printed_gb,
              coalesce(fix_suggestion, 'no suggestion available')) AS incident_summary,
       row_number() OVER (ORDER BY start_time, query_id) AS incident_id,
       TIMESTAMP '2024-03-28 09:00:00' AS enriched_at
FROM incident_runs i LEFT JOIN fix_playbook p ON p.failure_category = i.failure_category
