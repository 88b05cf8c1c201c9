SELECT shipment_id, sales_order_id, warehouse_id, carrier_id, order_date, requested_delivery_date,
       schedule_line_date, pick_start_at, pick_confirm_at, pack_start_at, pack_confirm_at,
       goods_issue_at, ship_date, planned_delivery_date, actual_delivery_date, order_quantity,
       quantity_picked, freight_cost_jpy, shipment_status, invoice_count,
       total_invoiced_amount_jpy, invoice_match_status, pick_time_hours, pack_time_hours,
       warehouse_processing_hours, transit_days, total_lead_time_days, delay_days,
       on_time_delivery_flag, order_accuracy_flag, invoice_match_flag
FROM fact_with_staged_columns
