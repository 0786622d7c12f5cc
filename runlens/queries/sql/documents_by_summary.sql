-- uses: incidents
SELECT *, incident_summary AS body FROM incidents WHERE body IS NOT NULL
