SELECT warehouse_id, date_id,
       count(*) FILTER (order_date = date_id) AS opened,
       count(*) FILTER (closed_on = date_id) AS closed,
       count(*) FILTER (order_date <= date_id AND (closed_on <= date_id) IS NOT TRUE) AS backlog
FROM (
    SELECT warehouse_id, order_date, if(ship_date < order_date, order_date, ship_date) AS closed_on
    FROM fct_logistics_performance
)
JOIN dim_date ON order_date IS NOT NULL
GROUP BY ALL
