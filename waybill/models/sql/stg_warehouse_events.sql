SELECT tanum AS warehouse_task_id, vbeln AS sales_document_id, lgnum AS warehouse_code,
       vorga AS process_type, @dotted_timestamp(confirm_ts) AS confirmed_at,
       @whole_number(menge_conf) AS quantity_confirmed
FROM sap_ewm_warehouse_events
