WITH compared AS (
    SELECT sales_document_id, count(*) AS export_rows, count(DISTINCT e) AS versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (sales_document_id))])
    FROM order_exports e
    WHERE sales_document_id IS NOT NULL
    GROUP BY sales_document_id
    HAVING export_rows > 1
)
SELECT sales_document_id, export_rows, versions,
       ifnull(list(name ORDER BY name) FILTER (value > 1), []) AS differing_columns
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (sales_document_id, export_rows, versions)))
GROUP BY ALL
