SELECT shipment_ref_standardized, count(*) AS invoice_count,
       sum(invoice_amount_jpy)::BIGINT AS total_invoiced_amount_jpy,
       min(invoice_date) AS first_invoice_date
FROM stg_carrier_invoices
GROUP BY ALL
