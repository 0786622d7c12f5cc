-- uses: history_from_event_log
WITH logged_statements AS (FROM history_from_event_log),
     tagged_statements AS ({{tagged_statements}}),
     runs AS ({{runs}})
FROM ({{model_health}})
