SELECT *, late_shipments / sum(late_shipments) OVER (PARTITION BY warehouse_id, carrier_id)
              AS cause_share
FROM (
    SELECT warehouse_id, carrier_id,
           ifnull(['neither', 'dispatch', 'carrier', 'both'][
                      1 + (ship_date > schedule_line_date)::INTEGER
                      + 2 * (actual_delivery_date > planned_delivery_date)::INTEGER],
                  'unknown') AS cause,
           count(*) AS late_shipments, sum(delay_days)::BIGINT AS total_delay_days,
           max(delay_days) AS max_delay_days
    FROM fct_logistics_performance
    WHERE delay_days > 0
    GROUP BY ALL
)
