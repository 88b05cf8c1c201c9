SELECT warehouse_id,
       (row_number() OVER (PARTITION BY warehouse_id
                           ORDER BY units_short DESC, short_orders DESC, material_id))::INTEGER
           AS short_rank,
       material_id, picked_orders, short_orders, units_short
FROM (
    SELECT warehouse_id, material_id, count(*) AS picked_orders,
           count(*) FILTER (short > 0) AS short_orders,
           (sum(short) FILTER (short > 0))::BIGINT AS units_short
    FROM (SELECT DISTINCT ON (sales_order_id) *, order_quantity::HUGEINT - quantity_picked AS short
          FROM fact_with_staged_columns)
    WHERE warehouse_id IS NOT NULL AND material_id IS NOT NULL AND short IS NOT NULL
    GROUP BY ALL
)
WHERE units_short > 0
QUALIFY short_rank <= 10
