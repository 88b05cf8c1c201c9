WITH worked AS (
    SELECT DISTINCT sales_order_id, warehouse_id, pick_start_at, goods_issue_at
    FROM fct_logistics_performance
    WHERE pick_start_at < goods_issue_at
), moves AS (
    SELECT warehouse_id, unnest([pick_start_at, goods_issue_at]) AS moment, unnest([1, -1]) AS step
    FROM worked
    UNION ALL
    SELECT warehouse_id, unnest(generate_series(
               min(pick_start_at)::DATE, max(goods_issue_at)::DATE, INTERVAL 1 DAY
           )), 0
    FROM worked
    GROUP BY warehouse_id
), levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY warehouse_id ORDER BY moment))::BIGINT AS in_progress
    FROM moves
), days AS (
    SELECT warehouse_id, moment::DATE AS work_date,
           (arg_max(in_progress, moment) - sum(step))::BIGINT AS carried_over,
           count(*) FILTER (step = 1) AS started, count(*) FILTER (step = -1) AS finished,
           max(in_progress) AS highest, first(moment ORDER BY in_progress DESC, moment) AS reached
    FROM levels
    GROUP BY ALL
)
SELECT * EXCLUDE (highest, reached), greatest(carried_over, highest) AS peak_orders,
       if(highest > carried_over, reached, work_date::TIMESTAMP) AS peak_at
FROM days
