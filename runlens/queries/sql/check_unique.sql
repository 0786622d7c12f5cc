WITH keys(table_name, column_name, key_value) AS (
    SELECT 'query_history', 'query_id', query_id FROM query_history
    UNION ALL SELECT 'order_header', 'order_id', order_id::VARCHAR FROM order_header
    UNION ALL SELECT 'franchise', 'franchise_id', franchise_id::VARCHAR FROM franchise
)
SELECT *, count(key_value) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
