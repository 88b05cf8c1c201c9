WITH days AS (
    SELECT unnest(generate_series(
               min(order_created_date),
               max(coalesce(actual_delivery_date, planned_delivery_date, ship_date,
                            order_created_date)),
               INTERVAL 1 DAY))::DATE AS date_id
    FROM orders_with_shipments
)
SELECT date_id,
       date_part('year', date_id)::INTEGER AS year_number,
       date_part('quarter', date_id)::INTEGER AS quarter_number,
       date_part('month', date_id)::INTEGER AS month_number,
       strftime(date_id, '%b') AS month_name,
       date_part('day', date_id)::INTEGER AS day_of_month,
       (isodow(date_id) % 7)::INTEGER AS day_of_week_number,
       strftime(date_id, '%a') AS day_of_week_name,
       isodow(date_id) >= 6 AS is_weekend
FROM days
