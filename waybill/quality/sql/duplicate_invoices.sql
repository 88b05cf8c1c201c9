SELECT shipment_ref_standardized, vendor_id, invoice_amount_jpy,
       count(DISTINCT invoice_document_id) AS documents,
       list_sort(list(DISTINCT invoice_document_id)) AS document_ids,
       min(posting_date) AS first_posting_date, max(posting_date) AS last_posting_date,
       invoice_amount_jpy * (documents - 1) AS excess_amount_jpy
FROM stg_carrier_invoices
WHERE invoice_document_id IS NOT NULL AND invoice_amount_jpy IS NOT NULL
  AND shipment_ref_standardized <> ''
GROUP BY shipment_ref_standardized, vendor_id, invoice_amount_jpy
HAVING documents > 1
