WITH pairs AS (
    SELECT 'vendor' AS lookup, vendor_id AS raw_value, carrier_id AS standard_id
    FROM stg_carrier_invoices JOIN shipments_by_reference USING (shipment_ref_standardized)
    UNION ALL
    SELECT 'warehouse_number', warehouse_code, standard_warehouse_id
    FROM stg_sales_orders
    JOIN shipment_milestones USING (sales_document_id)
    JOIN warehouse_mapping ON plant_code = raw_warehouse_code
), counted AS (
    SELECT lookup, raw_value, standard_id, count(*) AS agreeing
    FROM pairs
    WHERE raw_value IS NOT NULL AND standard_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(agreeing) OVER (PARTITION BY lookup, raw_value))::BIGINT AS observed
FROM counted
QUALIFY row_number() OVER (PARTITION BY lookup, raw_value ORDER BY agreeing DESC, standard_id) = 1
