-- uses: categories, incident_runs
SELECT category AS failure_category, count(query_id) AS failure_count
FROM categories LEFT JOIN incident_runs i
  ON i.failure_category = category AND is_failure AND run_date >= DATE '2024-03-21'
GROUP BY category
