SELECT carrier_id, delivery_date,
       count(*) FILTER (age = 0) AS deliveries,
       count(*) FILTER (age < 28) AS deliveries_28d,
       avg(on_time) FILTER (age < 28) AS on_time_rate_28d,
       avg(on_time) FILTER (age >= 28) AS previous_rate_28d
FROM (
    SELECT carrier_id, delivery_date, delivery_date - actual_delivery_date AS age,
           on_time_delivery_flag::INTEGER AS on_time
    FROM (SELECT DISTINCT carrier_id, actual_delivery_date AS delivery_date
          FROM fct_logistics_performance)
    JOIN fct_logistics_performance USING (carrier_id)
)
WHERE age BETWEEN 0 AND 55
GROUP BY ALL
