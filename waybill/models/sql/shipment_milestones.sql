SELECT sales_document_id,
       max(warehouse_code) AS warehouse_code,
       max(confirmed_at) FILTER (process_type = 'PICK_START') AS pick_start_at,
       max(confirmed_at) FILTER (process_type = 'PICK_CONFIRM') AS pick_confirm_at,
       max(confirmed_at) FILTER (process_type = 'PACK_START') AS pack_start_at,
       max(confirmed_at) FILTER (process_type = 'PACK_CONFIRM') AS pack_confirm_at,
       max(confirmed_at) FILTER (process_type = 'LOAD') AS load_at,
       max(confirmed_at) FILTER (process_type = 'GOODS_ISSUE') AS goods_issue_at,
       max(quantity_confirmed) FILTER (process_type = 'PICK_CONFIRM') AS quantity_picked
FROM stg_warehouse_events
GROUP BY ALL
