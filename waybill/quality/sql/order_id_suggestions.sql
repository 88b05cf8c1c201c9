WITH mentions AS (
    SELECT 'sap_ewm_warehouse_events' AS raw_table, vbeln AS written_id
    FROM sap_ewm_warehouse_events
    UNION ALL
    SELECT 'transportation_tracking', order_ref FROM transportation_tracking
), unknown AS (
    SELECT raw_table, written_id, count(*) AS lost_rows
    FROM mentions ANTI JOIN sap_sales_orders ON written_id = vbeln
    GROUP BY ALL
)
SELECT raw_table, written_id, lost_rows, min(sales_document_id) AS suggested_order_id
FROM unknown JOIN stg_sales_orders ON @bare_id(written_id) = @bare_id(sales_document_id)
GROUP BY ALL
HAVING count(*) = 1
