SELECT *, request ->> 'query' AS query_text,
       coalesce(try_cast(request ->> 'limit' AS HUGEINT), 5) AS hit_limit
FROM (SELECT *, CASE WHEN json_valid(request_json) THEN request_json END AS request
      FROM search_requests)
WHERE json_type(request, '$.query') = 'VARCHAR'
  AND coalesce(json_type(request, '$.limit'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND hit_limit > 0
