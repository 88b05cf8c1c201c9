SELECT shipment_id, min(carrier_id) AS carrier_id, min(ship_date) AS ship_date,
       max(planned_delivery_date) AS planned_delivery_date,
       ((SELECT max(order_date) FROM fct_logistics_performance)
           - max(f.planned_delivery_date))::INTEGER AS days_overdue,
       count(DISTINCT sales_order_id) AS orders
FROM fct_logistics_performance f
WHERE f.ship_date IS NOT NULL AND shipment_id <> ''
GROUP BY shipment_id
HAVING count(actual_delivery_date) = 0
   AND max(f.planned_delivery_date) < (SELECT max(order_date) FROM fct_logistics_performance)
