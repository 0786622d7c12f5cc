-- uses: documents_by_summary, valid_searches, filtered_incidents
WITH corpus AS (FROM documents_by_summary),
     scores AS (FROM ({{search_scores}}) SEMI JOIN filtered_incidents USING (request_id, query_id))
{{best_hits}}
