WITH waiting AS (
    SELECT *, as_of_date - order_date AS age,
           row_number() OVER (PARTITION BY sales_order_id) AS nth_of_order
    FROM (SELECT *, max(order_date) OVER () AS as_of_date FROM fct_logistics_performance)
    WHERE ship_date IS NULL
)
SELECT warehouse_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 30 THEN '31+' WHEN age > 7 THEN '8-30'
            ELSE '0-7' END AS age_bucket,
       as_of_date, count(*) AS backlog_volume,
       ifnull(sum(order_quantity) FILTER (nth_of_order = 1), 0)::BIGINT AS backlog_units,
       avg(age) AS avg_age_days, max(age)::INTEGER AS max_age_days
FROM waiting
GROUP BY ALL
