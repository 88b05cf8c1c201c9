WITH RECURSIVE links AS (
    SELECT sales_document_id, shipment_ref_standardized, freight_cost_jpy
    FROM stg_shipments
    WHERE sales_document_id IS NOT NULL AND shipment_ref_standardized <> ''
), reachable(sales_document_id, origin) AS (
    SELECT sales_document_id, sales_document_id FROM links
    UNION
    SELECT onward.sales_document_id, origin
    FROM reachable
    JOIN links own USING (sales_document_id)
    JOIN links onward USING (shipment_ref_standardized)
), members AS (
    SELECT sales_document_id, min(origin) AS group_id FROM reachable GROUP BY ALL
), tracked AS (
    SELECT group_id, count(DISTINCT sales_document_id) AS group_orders,
           count(DISTINCT shipment_ref_standardized) AS group_shipments,
           ifnull(sum(freight_cost_jpy), 0)::BIGINT AS group_freight_jpy
    FROM links JOIN members USING (sales_document_id)
    GROUP BY ALL
), invoiced AS (
    SELECT group_id, ifnull(sum(invoice_amount_jpy), 0)::BIGINT AS group_invoiced_jpy
    FROM (SELECT DISTINCT group_id, shipment_ref_standardized
          FROM links JOIN members USING (sales_document_id))
    LEFT JOIN stg_carrier_invoices USING (shipment_ref_standardized)
    GROUP BY ALL
)
SELECT * FROM members JOIN tracked USING (group_id) JOIN invoiced USING (group_id)
