SELECT warehouse_id, date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS fact_rows, count(ship_date) AS shipped, count(actual_delivery_date) AS delivered,
       count(*) FILTER (on_time_delivery_flag) / nullif(delivered, 0) AS on_time_delivery_rate,
       count(*) FILTER (ship_date <= schedule_line_date) / nullif(shipped, 0)
           AS on_time_dispatch_rate,
       count(*) FILTER (actual_delivery_date <= planned_delivery_date) / nullif(delivered, 0)
           AS sla_compliance,
       count(*) FILTER (delay_days > 0) AS late_shipments
FROM fct_logistics_performance
GROUP BY warehouse_id, order_month
