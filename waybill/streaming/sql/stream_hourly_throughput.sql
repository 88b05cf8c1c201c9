SELECT warehouse_code, date_trunc('hour', confirmed_at) AS hour_start, count(*) AS scans,
       count(*) FILTER (process_type = 'PICK_CONFIRM') AS picks,
       count(*) FILTER (process_type = 'PACK_CONFIRM') AS packs,
       count(*) FILTER (process_type = 'GOODS_ISSUE') AS goods_issues,
       ifnull(sum(quantity_confirmed) FILTER (process_type = 'GOODS_ISSUE'), 0)::BIGINT
           AS units_issued
FROM (SELECT DISTINCT * FROM stg_warehouse_events)
WHERE confirmed_at IS NOT NULL
GROUP BY ALL
