-- uses: runs
WITH overlap AS (SELECT INTERVAL 0 HOUR) FROM ({{three_loads}})
