-- uses: categories
SELECT query_id, category AS reviewed_category
FROM incident_reviews r JOIN categories ON category = lower(trim(r.reviewed_category, ' '))
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY reviewed_at DESC, review_id DESC) = 1
