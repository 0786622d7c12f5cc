-- uses: incidents
SELECT query_id, failure_category, fix_suggestion FROM incidents
