WITH entries(ref, is_posting, amount) AS (
    SELECT shipment_ref_standardized, false, freight_cost_jpy
    FROM (SELECT DISTINCT * FROM stg_shipments)
    UNION ALL
    SELECT shipment_ref_standardized, true, invoice_amount_jpy
    FROM (SELECT DISTINCT * FROM stg_carrier_invoices)
)
SELECT ref AS shipment_ref_standardized,
       count(*) FILTER (NOT is_posting) AS shipment_rows,
       count(*) FILTER (is_posting) AS postings,
       (sum(amount) FILTER (NOT is_posting))::BIGINT AS freight_jpy,
       (sum(amount) FILTER (is_posting))::BIGINT AS invoiced_jpy,
       invoiced_jpy - freight_jpy AS variance_jpy,
       CASE WHEN shipment_rows = 0 THEN 'no shipment' WHEN postings = 0 THEN 'no invoice'
            WHEN variance_jpy > 0 THEN 'overbilled' WHEN variance_jpy < 0 THEN 'underbilled'
            WHEN variance_jpy = 0 THEN 'agreed' ELSE 'amount missing' END AS finding
FROM entries
WHERE ref <> ''
GROUP BY ref
