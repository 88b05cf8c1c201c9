WITH failing(model, column_name, test, failing_value) AS (
    SELECT 'stg_carrier_invoices', 'invoice_document_id', 'unique', invoice_document_id
    FROM stg_carrier_invoices
    QUALIFY count(invoice_document_id) OVER (PARTITION BY invoice_document_id) > 1
    UNION ALL
    SELECT 'stg_carrier_invoices', 'invoice_amount_jpy', 'not_null', NULL
    FROM stg_carrier_invoices WHERE invoice_amount_jpy IS NULL
    UNION ALL
    SELECT 'stg_carrier_invoices', 'currency_code', 'accepted_values', currency_code
    FROM stg_carrier_invoices WHERE currency_code <> 'JPY'
    UNION ALL
    SELECT 'stg_carrier_invoices', 'shipment_ref_standardized', 'relationships',
           shipment_ref_standardized
    FROM stg_carrier_invoices
    ANTI JOIN fct_logistics_performance ON shipment_ref_standardized = shipment_id
    WHERE shipment_ref_standardized IS NOT NULL
    UNION ALL
    SELECT 'stg_warehouse_events', 'warehouse_task_id', 'unique', warehouse_task_id
    FROM stg_warehouse_events
    QUALIFY count(warehouse_task_id) OVER (PARTITION BY warehouse_task_id) > 1
    UNION ALL
    SELECT 'stg_warehouse_events', 'warehouse_task_id', 'not_null', NULL
    FROM stg_warehouse_events WHERE warehouse_task_id IS NULL
    UNION ALL
    SELECT 'stg_sales_orders', 'plant_code', 'relationships', plant_code
    FROM stg_sales_orders ANTI JOIN warehouse_mapping ON plant_code = raw_warehouse_code
    WHERE plant_code IS NOT NULL
    UNION ALL
    SELECT 'shipment_costs', 'invoice_count', 'accepted_values', invoice_count::VARCHAR
    FROM shipment_costs WHERE invoice_count <> 1
    UNION ALL
    SELECT 'fct_logistics_performance', 'requested_delivery_date', 'relationships',
           requested_delivery_date::VARCHAR
    FROM fct_logistics_performance ANTI JOIN dim_date ON requested_delivery_date = date_id
    WHERE requested_delivery_date IS NOT NULL
)
SELECT *, count(*) AS failing_rows FROM failing GROUP BY ALL
