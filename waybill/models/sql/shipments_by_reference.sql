WITH shipped AS (
    SELECT *, row_number() OVER (
               PARTITION BY shipment_ref_standardized, sales_document_id, freight_cost_jpy
           ) AS copy_no
    FROM stg_shipments LEFT JOIN carrier_mapping ON carrier_raw = raw_carrier_name
    WHERE shipment_ref_standardized <> ''
)
SELECT shipment_ref_standardized, min(standard_carrier_code) AS carrier_id,
       min(ship_date) AS ship_date,
       (sum(freight_cost_jpy) FILTER (copy_no = 1))::BIGINT AS freight_jpy
FROM shipped
GROUP BY ALL
