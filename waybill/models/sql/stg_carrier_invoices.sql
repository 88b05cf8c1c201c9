SELECT belnr AS invoice_document_id, lifnr AS vendor_id,
       @digits_only(vbeln_ref) AS shipment_ref_standardized,
       @dotted_date(budat) AS posting_date, @dotted_date(rechnungsdatum) AS invoice_date,
       @whole_number(wrbtr) AS invoice_amount_jpy, waers AS currency_code
FROM carrier_invoices
