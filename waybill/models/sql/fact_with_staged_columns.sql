SELECT c.*,
       ifnull(shipment_ref_standardized, sales_document_id) AS shipment_id,
       sales_document_id AS sales_order_id,
       order_created_date AS order_date,
       (SELECT standard_warehouse_id FROM warehouse_mapping WHERE raw_warehouse_code = plant_code)
           AS warehouse_id,
       (SELECT standard_carrier_code FROM carrier_mapping WHERE raw_carrier_name = carrier_raw)
           AS carrier_id,
       @tenth_hours(pick_seconds) AS pick_time_hours,
       @tenth_hours(pack_seconds) AS pack_time_hours,
       @tenth_hours(processing_seconds) AS warehouse_processing_hours,
       (actual_delivery_date - ship_date)::INTEGER AS transit_days,
       (actual_delivery_date - order_created_date)::INTEGER AS total_lead_time_days,
       (actual_delivery_date - requested_delivery_date)::INTEGER AS delay_days,
       if(actual_delivery_date IS NOT NULL, (delay_days <= 0) IS TRUE, NULL)
           AS on_time_delivery_flag,
       if(quantity_picked IS NOT NULL, (quantity_picked = order_quantity) IS TRUE, NULL)
           AS order_accuracy_flag,
       invoice_count IS NOT NULL AS invoice_match_flag
FROM (
    SELECT *,
           epoch(pick_confirm_at - pick_start_at)::BIGINT AS pick_seconds,
           epoch(pack_confirm_at - pack_start_at)::BIGINT AS pack_seconds,
           epoch(ifnull(goods_issue_at, pack_confirm_at) - pick_start_at)::BIGINT
               AS processing_seconds
    FROM shipment_costs
) c
