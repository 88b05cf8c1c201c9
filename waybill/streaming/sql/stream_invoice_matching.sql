SELECT shipment_ref_standardized,
       count(*) FILTER (NOT is_posting) AS shipment_rows,
       count(*) FILTER (is_posting) AS invoice_count,
       sum(invoice_amount_jpy)::BIGINT AS total_invoiced_amount_jpy,
       min(invoice_date) AS first_invoice_date,
       CASE WHEN shipment_rows = 0 THEN 'invoice without shipment'
            WHEN invoice_count > 0 THEN 'matched'
            WHEN count(actual_delivery_date) > 0 THEN 'delivered, awaiting invoice'
            WHEN count(ship_date) > 0 THEN 'shipped, awaiting invoice'
            ELSE 'not yet shipped' END AS match_status
FROM (
    SELECT *, false AS is_posting FROM stg_shipments
    UNION ALL BY NAME
    SELECT *, true AS is_posting FROM stg_carrier_invoices
)
WHERE shipment_ref_standardized <> ''
GROUP BY shipment_ref_standardized
