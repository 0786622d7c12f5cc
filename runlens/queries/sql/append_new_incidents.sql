-- uses: runs, enrich_incidents
WITH passes AS (
    SELECT query_id, min(moment) AS moment
    FROM runs
    JOIN (VALUES (TIMESTAMP '2024-03-01'), (TIMESTAMP '2024-03-28 09:00:00')) pass(moment)
      ON logged_at <= moment
    GROUP BY query_id
)
SELECT e.* REPLACE (moment AS enriched_at,
                    row_number() OVER (ORDER BY moment, start_time, e.query_id) AS incident_id)
FROM enrich_incidents e JOIN passes p ON p.query_id = e.query_id
