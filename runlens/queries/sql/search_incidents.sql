-- uses: documents_by_summary, valid_searches
WITH corpus AS (FROM documents_by_summary), scores AS ({{search_scores}})
{{best_hits}}
