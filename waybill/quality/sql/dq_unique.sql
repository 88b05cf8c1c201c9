SELECT * FROM (
    SELECT 'fct_logistics_performance' AS model, shipment_id AS key_value,
           'shipment_id' AS column_name, count(*) AS row_count,
           count(DISTINCT sales_order_id) AS order_count
    FROM fct_logistics_performance GROUP BY shipment_id
    UNION ALL
    SELECT 'dim_carrier', carrier_id, 'carrier_id', count(*), NULL
    FROM dim_carrier GROUP BY carrier_id
    UNION ALL
    SELECT 'dim_warehouse', warehouse_id, 'warehouse_id', count(*), NULL
    FROM dim_warehouse GROUP BY warehouse_id
)
WHERE key_value IS NOT NULL AND row_count > 1
