WITH repeats AS (SELECT * FROM dq_unique),
     counted(model, column_name, test, failures) AS (
    SELECT 'fct_logistics_performance', 'shipment_id', 'unique', count(*)
    FROM repeats WHERE model = 'fct_logistics_performance'
    UNION ALL
    SELECT 'fct_logistics_performance', 'shipment_id', 'not_null', count(*)
    FROM fct_logistics_performance WHERE shipment_id IS NULL
    UNION ALL
    SELECT 'fct_logistics_performance', 'sales_order_id', 'not_null', count(*)
    FROM fct_logistics_performance WHERE sales_order_id IS NULL
    UNION ALL
    SELECT 'fct_logistics_performance', 'carrier_id', 'relationships', count(carrier_id)
    FROM fct_logistics_performance ANTI JOIN dim_carrier USING (carrier_id)
    UNION ALL
    SELECT 'fct_logistics_performance', 'warehouse_id', 'relationships', count(warehouse_id)
    FROM fct_logistics_performance ANTI JOIN dim_warehouse USING (warehouse_id)
    UNION ALL
    SELECT 'fct_logistics_performance', 'shipment_status', 'accepted_values', count(*)
    FROM dq_accepted_values
    UNION ALL
    SELECT 'dim_carrier', 'carrier_id', 'unique', count(*) FROM repeats WHERE model = 'dim_carrier'
    UNION ALL
    SELECT 'dim_carrier', 'carrier_id', 'not_null', count(*)
    FROM dim_carrier WHERE carrier_id IS NULL
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_id', 'unique', count(*)
    FROM repeats WHERE model = 'dim_warehouse'
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_id', 'not_null', count(*)
    FROM dim_warehouse WHERE warehouse_id IS NULL
)
SELECT *, failures = 0 AS passed FROM counted
