-- uses: enrich_incidents
SELECT *, fix_suggestion[:200] AS fix_preview
FROM enrich_incidents ORDER BY start_time DESC, query_id LIMIT 10
