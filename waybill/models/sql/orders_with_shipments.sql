SELECT o.sales_document_id, customer_id, material_id, plant_code,
       o.* EXCLUDE (sales_document_id, customer_id, material_id, plant_code),
       m.* EXCLUDE (sales_document_id),
       s.* EXCLUDE (sales_document_id, service_level_raw, tracking_number)
FROM stg_sales_orders o
LEFT JOIN shipment_milestones m USING (sales_document_id)
LEFT JOIN stg_shipments s USING (sales_document_id)
