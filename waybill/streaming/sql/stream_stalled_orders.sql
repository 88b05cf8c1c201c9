WITH steps AS (
    SELECT *, list_position(['PICK_START', 'PICK_CONFIRM', 'PACK_START', 'PACK_CONFIRM', 'LOAD',
                             'GOODS_ISSUE'], process_type) AS step_no
    FROM stg_warehouse_events
    WHERE sales_document_id IS NOT NULL AND confirmed_at IS NOT NULL AND step_no > 0
)
SELECT * FROM (
    SELECT sales_document_id,
           last(process_type ORDER BY confirmed_at, step_no) AS last_step,
           max(confirmed_at) AS last_scan_at,
           date_diff('second', last_scan_at, (SELECT max(confirmed_at) FROM steps)) AS idle_seconds
    FROM steps
    GROUP BY sales_document_id
    HAVING NOT bool_or(process_type = 'GOODS_ISSUE')
)
WHERE idle_seconds > 86400
