WITH dated AS (
    SELECT 'sap_sales_orders' AS raw_table, order_created_date AS day FROM order_exports
    UNION ALL SELECT 'sap_ewm_warehouse_events', confirmed_at::DATE FROM stg_warehouse_events
    UNION ALL SELECT 'transportation_tracking', ship_date FROM stg_shipments
    UNION ALL SELECT 'carrier_invoices', posting_date FROM stg_carrier_invoices
), calendar AS (
    SELECT raw_table, unnest(generate_series(
               min(day) - 49, (SELECT max(order_created_date) FROM order_exports), INTERVAL 1 DAY
           ))::DATE AS day
    FROM dated
    GROUP BY raw_table
), volumes AS (
    SELECT raw_table, day, count(dated.day) AS row_count
    FROM calendar LEFT JOIN dated USING (raw_table, day)
    GROUP BY raw_table, day
), compared AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER (
               PARTITION BY raw_table, dayofweek(day) ORDER BY day
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS usual_rows
    FROM volumes
)
SELECT *, CASE WHEN row_count = 0 THEN 'no rows'
               WHEN 2 * row_count < usual_rows THEN 'low'
               WHEN 2 * row_count > 3 * usual_rows THEN 'high' END AS finding
FROM compared
WHERE finding IS NOT NULL AND usual_rows > 0
  AND (row_count - usual_rows) * (row_count - usual_rows) > 16 * usual_rows
