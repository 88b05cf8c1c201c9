SELECT warehouse_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS fact_rows,
       avg(transit_days) AS avg_transit_days,
       avg(total_lead_time_days) AS avg_total_lead_time_days,
       avg(ship_date - order_date) AS avg_order_cycle_days,
       avg(goods_issue_at::DATE - order_date) AS avg_fulfillment_days
FROM fct_logistics_performance
GROUP BY ALL
