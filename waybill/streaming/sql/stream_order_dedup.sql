SELECT *, (SELECT count(*) FROM sap_sales_orders WHERE vbeln IS NOT DISTINCT FROM sales_document_id)
              AS export_rows
FROM stg_sales_orders
