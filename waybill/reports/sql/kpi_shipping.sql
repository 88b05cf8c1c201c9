SELECT date_trunc('month', ship_date)::DATE AS ship_month, shipment_status, count(*) AS shipments,
       avg(on_time_delivery_flag::INTEGER) AS on_time_delivery_rate,
       avg(delay_days) AS avg_delay_days
FROM fct_logistics_performance
WHERE ship_date IS NOT NULL
GROUP BY ALL
