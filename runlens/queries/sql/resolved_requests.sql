-- The metric requests whose names all stand for exactly one field.
WITH meanings AS (
    SELECT mart, field_kind, lower(trim(alias, ' ')) AS cleaned, min(field_name) AS field
    FROM (SELECT *, unnest(list_concat([field_name], synonyms)) AS alias FROM semantic_fields)
    GROUP BY ALL HAVING count(DISTINCT field_name) = 1
), dictionaries AS (
    SELECT mart, map(list(field_kind || ':' || cleaned), list(field)) AS fields
    FROM meanings GROUP BY mart
)
SELECT request_id, mart, filter_value,
       [fields['dimension:' || lower(trim(name, ' '))] FOR name IN coalesce(dimension_names, [])]
           AS dimensions,
       [fields['measure:' || lower(trim(name, ' '))] FOR name IN measure_names] AS measures,
       fields['dimension:' || lower(trim(filter_name, ' '))] AS filter_field
FROM metric_requests JOIN dictionaries USING (mart)
WHERE len(dimensions) = list_count(dimensions)
  AND len(measures) = list_count(measures) AND len(measures) > 0
  AND (filter_name IS NULL) = (filter_field IS NULL)
