-- The BM25 score of every document of `corpus` for every one of `valid_searches`.
WITH entries AS ({{index_entries}}), asked AS (
    SELECT DISTINCT request_id,
           unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+')) AS term
    FROM valid_searches
), sized AS (
    SELECT *, (SELECT count(*) FROM corpus) AS n,
           (SELECT sum(term_frequency) FROM entries) / (SELECT count(*) FROM corpus) AS mean_length
    FROM entries
)
SELECT request_id, query_id,
       round(sum(ln(1 + (n - document_frequency + 0.5) / (document_frequency + 0.5))
                 * 2.2 * term_frequency
                 / (term_frequency + 1.2 * (0.25 + 0.75 * document_length / mean_length))), 6)
           AS score
FROM asked JOIN sized USING (term) GROUP BY ALL
