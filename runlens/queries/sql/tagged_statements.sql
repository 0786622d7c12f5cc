-- uses: logged_statements
-- Adds `tag`: the query tag if it is a JSON object without a repeated key.
SELECT * EXCLUDE (well_formed),
       CASE WHEN json_type(well_formed) = 'OBJECT'
             AND len(json_keys(well_formed)) = list_unique(json_keys(well_formed))
            THEN well_formed END AS tag
FROM (SELECT *, CASE WHEN json_valid(query_tag) THEN query_tag END AS well_formed
      FROM logged_statements)
