SELECT warehouse_code, from_step, to_step, count(*) AS transitions,
       count(DISTINCT sales_document_id) AS orders, avg(gap) AS avg_seconds, max(gap) AS max_seconds
FROM (
    SELECT warehouse_code, sales_document_id, process_type AS from_step,
           lead(process_type) OVER scans AS to_step,
           date_diff('second', confirmed_at, lead(confirmed_at) OVER scans) AS gap
    FROM (SELECT DISTINCT * FROM stg_warehouse_events)
    WHERE sales_document_id IS NOT NULL AND process_type IS NOT NULL AND confirmed_at IS NOT NULL
    WINDOW scans AS (PARTITION BY sales_document_id
                     ORDER BY confirmed_at, warehouse_task_id, process_type, warehouse_code)
)
WHERE to_step IS NOT NULL
GROUP BY ALL
