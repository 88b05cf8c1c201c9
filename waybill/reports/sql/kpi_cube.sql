SELECT grouping(warehouse_id, carrier_id, order_month)::INTEGER AS rollup_level,
       warehouse_id, carrier_id, order_month,
       count(*) AS fact_rows, count(DISTINCT sales_order_id) AS orders,
       count(*) FILTER (ship_date IS NULL) AS backlog_volume,
       count(*) FILTER (delay_days > 0) AS late_shipments,
       avg(on_time_delivery_flag::INTEGER) AS on_time_delivery_rate,
       avg(invoice_match_flag::INTEGER) AS invoice_match_rate,
       avg(total_lead_time_days) AS avg_total_lead_time_days,
       ifnull(sum(freight_cost_jpy), 0)::BIGINT AS freight_jpy
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fct_logistics_performance)
GROUP BY CUBE (warehouse_id, carrier_id, order_month)
HAVING fact_rows > 0
