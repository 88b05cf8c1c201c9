WITH strays AS MATERIALIZED (
    SELECT row_number() OVER () AS posting_no, invoice_document_id, vendor_id,
           shipment_ref_standardized, invoice_date, standard_id AS carrier_id, invoice_amount_jpy
    FROM stg_carrier_invoices
    ANTI JOIN shipments_by_reference USING (shipment_ref_standardized)
    LEFT JOIN inferred_lookups ON lookup = 'vendor' AND raw_value = vendor_id
), uninvoiced AS (
    SELECT * FROM shipments_by_reference
    ANTI JOIN stg_carrier_invoices USING (shipment_ref_standardized)
), candidates AS (
    SELECT posting_no, ship_date,
           list(u.shipment_ref_standardized ORDER BY u.shipment_ref_standardized) AS refs
    FROM strays JOIN uninvoiced u USING (carrier_id)
    WHERE freight_jpy = invoice_amount_jpy AND invoice_date >= ship_date
    GROUP BY posting_no, ship_date
    QUALIFY ship_date = max(ship_date) OVER (PARTITION BY posting_no)
)
SELECT * EXCLUDE (posting_no, refs, ship_date),
       refs[row_number() OVER (
           PARTITION BY carrier_id, invoice_amount_jpy, ship_date
           ORDER BY invoice_date, invoice_document_id, vendor_id, shipment_ref_standardized
       )] AS suggested_ref,
       ship_date, len(refs) AS equal_candidates, (invoice_date - ship_date)::INT AS billing_days
FROM strays LEFT JOIN candidates USING (posting_no)
