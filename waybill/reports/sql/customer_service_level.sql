SELECT customer_id, count(*) AS orders,
       count(*) FILTER (delivered) AS delivered_orders,
       count(*) FILTER (on_time) AS on_time_orders,
       count(*) FILTER (on_time AND order_accuracy_flag) AS otif_orders,
       otif_orders / nullif(delivered_orders, 0) AS otif_rate,
       ifnull(sum(worst_delay) FILTER (delivered AND worst_delay > 0), 0)::BIGINT AS days_lost
FROM (
    SELECT customer_id, sales_order_id, order_accuracy_flag,
           count(actual_delivery_date) = count(*) AS delivered,
           count(*) FILTER (on_time_delivery_flag) = count(*) AS on_time,
           max(delay_days) AS worst_delay
    FROM fact_with_staged_columns
    GROUP BY ALL
)
GROUP BY customer_id
