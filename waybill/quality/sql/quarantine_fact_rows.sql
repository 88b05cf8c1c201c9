SELECT shipment_id, sales_order_id, ship_date, freight_cost_jpy, shipment_status,
       [test FOR test IN [
           if(shipment_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'delayed - customs'),
              'accepted_values', NULL),
           if(order_date > ship_date OR ship_date > actual_delivery_date
              OR pick_start_at > pick_confirm_at OR pick_confirm_at > pack_start_at
              OR pack_start_at > pack_confirm_at OR pack_confirm_at > goods_issue_at,
              'date_sequence', NULL),
           if(freight_cost_jpy < 0, 'non_negative', NULL),
           if(shipment_id IS NULL OR sales_order_id IS NULL, 'not_null', NULL),
           if(count(shipment_id) OVER (PARTITION BY shipment_id) > 1, 'unique', NULL)
       ] IF test IS NOT NULL] AS failed_tests,
       if(len(failed_tests) = 0, 'trusted', 'quarantine') AS stored_in
FROM fct_logistics_performance
