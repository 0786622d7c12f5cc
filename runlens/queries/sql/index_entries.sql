-- The inverted index of `corpus`.
WITH occurrences AS (
    SELECT query_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{Nd}]+')) AS term FROM corpus
)
SELECT term, query_id, count(*) AS term_frequency,
       (sum(count(*)) OVER (PARTITION BY query_id))::BIGINT AS document_length,
       count(*) OVER (PARTITION BY term) AS document_frequency
FROM occurrences GROUP BY term, query_id
