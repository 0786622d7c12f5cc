-- uses: incidents, valid_searches
WITH corpus AS (SELECT *, incident_description AS body FROM incidents WHERE body IS NOT NULL),
     scores AS ({{search_scores}})
{{best_hits}}
