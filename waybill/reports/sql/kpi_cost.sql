SELECT warehouse_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS costed_rows,
       count(DISTINCT sales_order_id) AS orders, sum(freight_cost_jpy)::BIGINT AS freight_jpy,
       freight_jpy / orders AS cost_per_order_jpy
FROM fct_logistics_performance
WHERE freight_cost_jpy IS NOT NULL
GROUP BY warehouse_id, order_month
