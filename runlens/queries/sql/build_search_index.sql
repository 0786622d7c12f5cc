-- uses: documents_by_summary
WITH corpus AS (FROM documents_by_summary) FROM ({{index_entries}})
