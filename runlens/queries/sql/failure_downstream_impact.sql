-- uses: model_status
WITH RECURSIVE failing AS (
    SELECT dbt_model_name AS name FROM model_status WHERE last_status = 'FAIL' AND name IS NOT NULL
), reached(origin, model, hops) USING KEY (origin, model) AS (
    SELECT name, name, 0 FROM failing
    UNION ALL
    SELECT DISTINCT origin, model_name, hops + 1
    FROM reached r JOIN model_refs ON parent_name = r.model
    WHERE NOT EXISTS (FROM recurring.reached k WHERE k.origin = r.origin AND k.model = model_name)
)
SELECT origin AS failing_model, model AS downstream_model, hops,
       model IN (FROM failing) AS downstream_is_failing
FROM reached WHERE hops > 0
