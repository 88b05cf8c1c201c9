WITH postings AS (
    SELECT invoice_amount_jpy AS amount,
           (SELECT count(*) FROM orders_with_shipments o
            WHERE o.shipment_ref_standardized = i.shipment_ref_standardized) AS fact_rows,
           EXISTS (SELECT 1 FROM stg_shipments s
                   WHERE s.shipment_ref_standardized = i.shipment_ref_standardized) AS shipped,
           shipment_ref_standardized IS NULL AS unreferenced
    FROM stg_carrier_invoices i
)
SELECT fate, count(fact_rows) AS postings, ifnull(sum(amount), 0)::BIGINT AS posted_jpy,
       ifnull(sum(amount * fact_rows), 0)::BIGINT AS in_fact_jpy
FROM unnest(['no_reference', 'no_shipment', 'no_order', 'counted_once', 'counted_repeatedly'])
     fates(fate)
LEFT JOIN postings ON fate = CASE WHEN unreferenced THEN 'no_reference'
                                  WHEN NOT shipped THEN 'no_shipment'
                                  WHEN fact_rows = 0 THEN 'no_order'
                                  WHEN fact_rows = 1 THEN 'counted_once'
                                  ELSE 'counted_repeatedly' END
GROUP BY ALL
