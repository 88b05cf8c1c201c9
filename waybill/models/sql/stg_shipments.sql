SELECT @digits_only(shipment_ref) AS shipment_ref_standardized,
       order_ref AS sales_document_id,
       carrier AS carrier_raw,
       @sheet_date(ship_date) AS ship_date,
       @sheet_date(planned_delivery_date) AS planned_delivery_date,
       @sheet_date(actual_delivery_date) AS actual_delivery_date,
       @whole_number(bare_cost) AS freight_cost_jpy,
       status AS shipment_status,
       destination_city,
       service_level AS service_level_raw,
       tracking_number
FROM (SELECT *, translate(freight_cost_jpy, '¥,', '') AS bare_cost FROM transportation_tracking)
