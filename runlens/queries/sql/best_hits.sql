-- The first of `scores` for every one of `valid_searches`.
SELECT s.request_id,
       (row_number() OVER (PARTITION BY s.request_id ORDER BY score DESC, s.query_id))::INT
           AS position,
       s.query_id, score, i.dbt_model_name, i.failure_category, i.fix_suggestion
FROM scores s JOIN valid_searches USING (request_id) JOIN incidents i USING (query_id)
QUALIFY position <= hit_limit
