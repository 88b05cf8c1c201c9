WITH filled AS (
    UNPIVOT (SELECT 'fct_logistics_performance' AS model, count(*) AS total_rows, count(COLUMNS(*))
             FROM fct_logistics_performance)
    ON COLUMNS(* EXCLUDE (model, total_rows))
    UNION ALL
    UNPIVOT (SELECT 'dim_carrier' AS model, count(*) AS total_rows, count(COLUMNS(*))
             FROM dim_carrier)
    ON COLUMNS(* EXCLUDE (model, total_rows))
    UNION ALL
    UNPIVOT (SELECT 'dim_warehouse' AS model, count(*) AS total_rows, count(COLUMNS(*))
             FROM dim_warehouse)
    ON COLUMNS(* EXCLUDE (model, total_rows))
)
SELECT model, name AS column_name, total_rows, total_rows - value AS null_rows,
       model || '.' || name IN ('fct_logistics_performance.shipment_id',
                                'fct_logistics_performance.sales_order_id',
                                'dim_carrier.carrier_id',
                                'dim_warehouse.warehouse_id') AS is_required,
       NOT (is_required AND null_rows > 0) AS passed
FROM filled
