SELECT lookup, raw_value, count(*) AS row_count, count(DISTINCT sales_document_id) AS orders,
       ifnull(sum(freight_cost_jpy), 0)::BIGINT AS freight_jpy,
       max(order_created_date) AS last_order_date
FROM (
    SELECT 'carrier' AS lookup, carrier_raw AS raw_value, *
    FROM orders_with_shipments ANTI JOIN carrier_mapping ON carrier_raw = raw_carrier_name
    UNION ALL
    SELECT 'warehouse', plant_code, *
    FROM orders_with_shipments ANTI JOIN warehouse_mapping ON plant_code = raw_warehouse_code
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
