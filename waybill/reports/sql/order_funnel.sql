SELECT order_month, stage_no::INTEGER AS stage_no, stage,
       count(*) FILTER (stands_at = stage_no) AS orders_at_stage,
       count(*) FILTER (stands_at >= stage_no) AS orders_reached,
       avg((stands_at >= stage_no)::INTEGER) AS reached_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           max(CASE WHEN invoice_match_flag THEN 7
                    WHEN actual_delivery_date IS NOT NULL THEN 6
                    WHEN ship_date IS NOT NULL THEN 5
                    WHEN goods_issue_at IS NOT NULL THEN 4
                    WHEN pack_confirm_at IS NOT NULL THEN 3
                    WHEN pick_confirm_at IS NOT NULL THEN 2
                    ELSE 1 END) AS stands_at,
           unnest(range(1, 8)) AS stage_no,
           unnest(['ordered', 'picked', 'packed', 'issued', 'shipped', 'delivered', 'invoiced'])
               AS stage
    FROM fct_logistics_performance
    GROUP BY sales_order_id, order_month
)
GROUP BY ALL
