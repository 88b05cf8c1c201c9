SELECT shipment_status, count(*) AS row_count,
       min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
FROM fct_logistics_performance
WHERE shipment_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'delayed - customs')
GROUP BY ALL
