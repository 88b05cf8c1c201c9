SELECT warehouse_id,
       (SELECT min(warehouse_name) FROM dim_warehouse d WHERE d.warehouse_id = o.warehouse_id)
           AS warehouse_name,
       count(*) AS orders,
       avg(pick_time_hours) AS avg_pick_hours,
       avg(pack_time_hours) AS avg_pack_hours,
       avg(warehouse_processing_hours) AS avg_processing_hours,
       (sum(quantity_picked) FILTER (pick_time_hours IS NOT NULL))::DOUBLE
           / nullif(sum(pick_time_hours::DECIMAL(18, 1)) FILTER (quantity_picked IS NOT NULL), 0)
           AS units_per_pick_hour,
       avg(order_accuracy_flag::INTEGER) AS order_accuracy_rate
FROM (SELECT DISTINCT ON (sales_order_id) * FROM fct_logistics_performance) o
GROUP BY warehouse_id
