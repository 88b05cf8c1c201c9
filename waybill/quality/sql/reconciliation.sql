SELECT * FROM (VALUES
    (1, 'raw:sap_sales_orders', (SELECT count(*) FROM sap_sales_orders)),
    (2, 'staging: stg_sap__sales_orders (deduped)', (SELECT count(*) FROM stg_sales_orders)),
    (3, 'staging: stg_ewm__warehouse_events (distinct shipments w/events)',
        (SELECT count(sales_document_id) FROM shipment_milestones)),
    (4, 'staging: stg_transportation__shipments(shipped)', (SELECT count(*) FROM stg_shipments)),
    (5, 'staging: stg_finance__carrier_invoices (raw invoice postings)',
        (SELECT count(*) FROM stg_carrier_invoices)),
    (6, 'intermediate: int_shipment_costs (matched invoices)',
        (SELECT count(invoice_count) FROM shipment_costs)),
    (7, 'marts: fct_logistics_performance(final grain)',
        (SELECT count(*) FROM fct_logistics_performance))
) stages(stage_no, stage, row_count)
