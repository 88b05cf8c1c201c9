SELECT DISTINCT shipment_id, sales_order_id, carrier_id, actual_delivery_date, customer_id,
                requested_delivery_date, delay_days
FROM fact_with_staged_columns
WHERE delay_days > 0
