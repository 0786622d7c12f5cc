-- uses: runs
WITH overlap AS (SELECT INTERVAL 24 HOUR) FROM ({{three_loads}})
