SELECT carrier_id, count(*) AS shipments, count(*) / sum(count(*)) OVER () AS shipment_share,
       avg(on_time_delivery_flag::INTEGER) AS on_time_delivery_rate,
       count(*) FILTER (delay_days > 0) AS late_shipments,
       avg(transit_days) AS avg_transit_days, avg(freight_cost_jpy) AS avg_freight_jpy
FROM fct_logistics_performance
WHERE ship_date IS NOT NULL
GROUP BY carrier_id
