SELECT vbeln AS sales_document_id,
       @dotted_date(erdat) AS order_created_date,
       kunnr AS customer_id,
       matnr AS material_id,
       @whole_number(kwmeng) AS order_quantity,
       werks AS plant_code,
       @dotted_date(vdatu) AS requested_delivery_date,
       @dotted_date(edatu) AS schedule_line_date,
       vsbed AS shipping_condition_code,
       lprio AS delivery_priority_code,
       auft_status AS order_status
FROM sap_sales_orders
