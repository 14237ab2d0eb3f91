-- One row per step execution folded from start and end events (copies once).
WITH e AS (SELECT DISTINCT * FROM run_events),
g AS (
    SELECT run_id, step_order,
           arg_max(pipeline_name, (CASE WHEN event_kind = 'end' THEN 1 ELSE 0 END) * 1e15 + epoch(event_time) * 1e3 + event_id) AS pipeline_name,
           arg_max(step_name, (CASE WHEN event_kind = 'end' THEN 1 ELSE 0 END) * 1e15 + epoch(event_time) * 1e3 + event_id) AS step_name,
           min(event_time) FILTER (WHERE event_kind = 'start') AS start_time
    FROM e GROUP BY run_id, step_order
),
en AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step_order ORDER BY event_time DESC, event_id DESC) AS rn
        FROM e WHERE event_kind = 'end'
    ) WHERE rn = 1
)
SELECT g.run_id, g.step_order, g.pipeline_name, g.step_name, g.start_time,
       en.event_time AS end_time,
       coalesce(en.status, 'RUNNING') AS status,
       coalesce(en.records_processed, 0) AS records_processed,
       right(en.error_message, 2000) AS error_message,
       en.log_file_path
FROM g LEFT JOIN en ON en.run_id = g.run_id AND en.step_order = g.step_order
