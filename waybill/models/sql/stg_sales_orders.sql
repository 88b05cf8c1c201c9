SELECT DISTINCT ON (sales_document_id) *
FROM order_exports
ORDER BY ALL NULLS LAST
