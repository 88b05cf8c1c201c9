SELECT * FROM (
    SELECT shipment_id, sales_order_id,
           unnest(['order_date', 'ship_date', 'pick_start_at', 'pick_confirm_at', 'pack_start_at',
                   'pack_confirm_at']) AS first_column,
           unnest(['ship_date', 'actual_delivery_date', 'pick_confirm_at', 'pack_start_at',
                   'pack_confirm_at', 'goods_issue_at']) AS second_column,
           unnest([epoch(order_date) - epoch(ship_date),
                   epoch(ship_date) - epoch(actual_delivery_date),
                   epoch(pick_start_at) - epoch(pick_confirm_at),
                   epoch(pick_confirm_at) - epoch(pack_start_at),
                   epoch(pack_start_at) - epoch(pack_confirm_at),
                   epoch(pack_confirm_at) - epoch(goods_issue_at)])::BIGINT AS seconds_reversed
    FROM fct_logistics_performance
)
WHERE seconds_reversed > 0
