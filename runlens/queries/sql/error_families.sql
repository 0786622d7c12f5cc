-- uses: error_signatures
WITH RECURSIVE worded AS (
    SELECT signature, string_split(signature, ' ') AS words FROM error_signatures
), links AS (
    SELECT a.signature AS one, b.signature AS other
    FROM worded a JOIN worded b ON len(a.words) = len(b.words) AND len(a.words) >= 4
    WHERE len([pair FOR pair IN list_zip(a.words, b.words) IF pair[1] <> pair[2]]) = 1
), connected(signature, relative) AS (
    SELECT signature, signature FROM worded
    UNION SELECT signature, other FROM connected JOIN links ON one = relative
)
SELECT c.signature, min(relative) AS family, count(*) AS family_signatures,
       sum(failure_count)::BIGINT AS family_failures
FROM connected c JOIN error_signatures s ON s.signature = c.relative GROUP BY 1
