SELECT relationship, orphan_value, count(*) AS child_rows
FROM (
    SELECT 'fact_carrier', carrier_id
    FROM fct_logistics_performance ANTI JOIN dim_carrier USING (carrier_id)
    UNION ALL
    SELECT 'fact_warehouse', warehouse_id
    FROM fct_logistics_performance ANTI JOIN dim_warehouse USING (warehouse_id)
    UNION ALL
    SELECT 'event_order', sales_document_id
    FROM stg_warehouse_events ANTI JOIN stg_sales_orders USING (sales_document_id)
    UNION ALL
    SELECT 'shipment_order', sales_document_id
    FROM stg_shipments ANTI JOIN stg_sales_orders USING (sales_document_id)
    UNION ALL
    SELECT 'invoice_shipment', shipment_ref_standardized
    FROM stg_carrier_invoices ANTI JOIN stg_shipments USING (shipment_ref_standardized)
) orphans(relationship, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
