SELECT *, (row_number() OVER (
              PARTITION BY warehouse_id, destination_city
              ORDER BY median_transit_days, p90_transit_days, shipments DESC, carrier_id
          ))::INTEGER AS lane_rank
FROM (
    SELECT warehouse_id, destination_city, carrier_id, count(*) AS shipments,
           list_sort(list(transit_days))[(shipments + 1) // 2] AS median_transit_days,
           list_sort(list(transit_days))[(9 * shipments + 9) // 10] AS p90_transit_days,
           avg(freight_cost_jpy) AS avg_freight_jpy
    FROM fact_with_staged_columns
    WHERE warehouse_id || destination_city || carrier_id IS NOT NULL AND transit_days >= 0
    GROUP BY warehouse_id, destination_city, carrier_id
)
