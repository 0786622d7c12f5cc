-- uses: tagged_statements, runs
SELECT start_time::DATE AS log_date, warehouse_name,
       CASE WHEN coalesce(query_tag, '') = '' THEN 'untagged'
            WHEN tag IS NULL THEN 'unreadable'
            WHEN (tag ->> 'app') IS DISTINCT FROM 'dbt' THEN 'other_app'
            WHEN query_id NOT IN (SELECT query_id FROM runs) THEN 'other_type'
            ELSE 'run' END AS verdict,
       count(*) AS statement_count, sum(total_elapsed_time) / 1000 AS elapsed_seconds
FROM tagged_statements GROUP BY 1, 2, 3
