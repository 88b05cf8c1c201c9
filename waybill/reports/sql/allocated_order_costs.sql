WITH links AS (
    SELECT shipment_ref_standardized, sales_document_id,
           sum(DISTINCT freight_cost_jpy) AS freight,
           if(freight < 1, 1, freight) AS known
    FROM stg_shipments
    WHERE sales_document_id IS NOT NULL AND shipment_ref_standardized <> ''
    GROUP BY shipment_ref_standardized, sales_document_id
), weighted AS (
    SELECT *, coalesce(known, sum(known) OVER shipment // count(known) OVER shipment, 1) AS weight
    FROM links
    WINDOW shipment AS (PARTITION BY shipment_ref_standardized)
), shares AS (
    SELECT weighted.*, total_invoiced_amount_jpy AS billed,
           total_invoiced_amount_jpy * weight
               // sum(weight) OVER (PARTITION BY shipment_ref_standardized) AS part
    FROM weighted LEFT JOIN invoices_per_shipment USING (shipment_ref_standardized)
), settled AS (
    SELECT *, if(sales_document_id = min(sales_document_id) OVER shipment,
                 billed - sum(part) OVER shipment, 0) AS leftover
    FROM shares
    WINDOW shipment AS (PARTITION BY shipment_ref_standardized)
)
SELECT sales_document_id, count(*) AS shipments, count(billed) AS invoiced_shipments,
       ifnull(sum(freight), 0)::BIGINT AS freight_jpy,
       ifnull(sum(part + leftover), 0)::BIGINT AS invoiced_jpy
FROM settled
GROUP BY ALL
