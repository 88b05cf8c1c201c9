SELECT * FROM (
    SELECT shipment_id, sales_order_id, order_status, shipment_status, unnest([
        if(shipment_status = 'Delivered' AND actual_delivery_date IS NULL,
           'delivered without a date', NULL),
        if(shipment_status = 'In Transit' AND actual_delivery_date IS NOT NULL,
           'in transit after delivery', NULL),
        if(order_status IN ('BLOCKED', 'CANCELLED') AND ship_date IS NOT NULL,
           'stopped but shipped', NULL),
        if(order_status = 'COMPLETED' AND ship_date IS NULL, 'completed but not shipped', NULL),
        if(ship_date < goods_issue_at::DATE, 'shipped before goods issue', NULL)
    ]) AS "conflict"
    FROM fact_with_staged_columns
)
WHERE "conflict" IS NOT NULL
