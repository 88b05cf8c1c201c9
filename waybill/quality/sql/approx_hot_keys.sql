WITH ids(raw_table, column_name, key_value) AS (
    SELECT 'sap_sales_orders', unnest(['vbeln', 'kunnr', 'matnr']), unnest([vbeln, kunnr, matnr])
    FROM sap_sales_orders
    UNION ALL
    SELECT 'sap_ewm_warehouse_events', 'vbeln', vbeln FROM sap_ewm_warehouse_events
    UNION ALL
    SELECT 'transportation_tracking', 'order_ref', order_ref FROM transportation_tracking
    UNION ALL
    SELECT 'carrier_invoices', unnest(['vbeln_ref', 'lifnr']), unnest([vbeln_ref, lifnr])
    FROM carrier_invoices
)
SELECT raw_table, column_name, key_value,
       (sum(count(*)) OVER (PARTITION BY raw_table, column_name))::BIGINT AS filled_rows,
       count(*) AS estimated_rows
FROM ids
WHERE key_value IS NOT NULL
GROUP BY raw_table, column_name, key_value
QUALIFY 100 * estimated_rows >= filled_rows
