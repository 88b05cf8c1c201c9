SELECT warehouse_id, goods_issue_at::DATE AS issue_date, count(*) AS orders_issued,
       ifnull(sum(quantity_picked), 0)::BIGINT AS units_issued
FROM (SELECT DISTINCT ON (sales_order_id) * FROM fct_logistics_performance)
WHERE goods_issue_at IS NOT NULL
GROUP BY ALL
