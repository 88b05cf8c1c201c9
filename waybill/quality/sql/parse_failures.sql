WITH parsed_columns AS (
    SELECT raw_table, unnest(names) AS column_name, generate_subscripts(names, 1) AS nth
    FROM (VALUES
        ('sap_sales_orders', ['erdat', 'kwmeng', 'vdatu', 'edatu']),
        ('sap_ewm_warehouse_events', ['confirm_ts', 'menge_conf']),
        ('transportation_tracking', ['shipment_ref', 'ship_date', 'planned_delivery_date',
                                     'actual_delivery_date', 'freight_cost_jpy']),
        ('carrier_invoices', ['vbeln_ref', 'budat', 'rechnungsdatum', 'wrbtr'])
    ) listed(raw_table, names)
), judged(raw_table, texts, failures) AS (
    SELECT 'sap_sales_orders', [erdat, kwmeng, vdatu, edatu],
           [@dotted_date(erdat) IS NULL, @whole_number(kwmeng) IS NULL,
            @dotted_date(vdatu) IS NULL, @dotted_date(edatu) IS NULL]
    FROM sap_sales_orders
    UNION ALL
    SELECT 'sap_ewm_warehouse_events', [confirm_ts, menge_conf],
           [@dotted_timestamp(confirm_ts) IS NULL, @whole_number(menge_conf) IS NULL]
    FROM sap_ewm_warehouse_events
    UNION ALL
    SELECT 'transportation_tracking',
           [shipment_ref, ship_date, planned_delivery_date, actual_delivery_date, freight_cost_jpy],
           [@digits_only(shipment_ref) = '', @sheet_date(ship_date) IS NULL,
            @sheet_date(planned_delivery_date) IS NULL, @sheet_date(actual_delivery_date) IS NULL,
            @whole_number(bare_cost) IS NULL]
    FROM (SELECT *, translate(freight_cost_jpy, '¥,', '') AS bare_cost FROM transportation_tracking)
    UNION ALL
    SELECT 'carrier_invoices', [vbeln_ref, budat, rechnungsdatum, wrbtr],
           [@digits_only(vbeln_ref) = '', @dotted_date(budat) IS NULL,
            @dotted_date(rechnungsdatum) IS NULL, @whole_number(wrbtr) IS NULL]
    FROM carrier_invoices
), counted AS (
    SELECT raw_table, nth, text, lost, count(*) AS n
    FROM (SELECT raw_table, generate_subscripts(texts, 1) AS nth, unnest(texts) AS text,
                 unnest(failures) AS lost
          FROM judged)
    WHERE text IS NOT NULL
    GROUP BY ALL
)
SELECT raw_table, column_name,
       ifnull(sum(n), 0)::BIGINT AS present,
       ifnull(sum(n) FILTER (lost), 0)::BIGINT AS failed,
       first(text ORDER BY n DESC, text) FILTER (lost) AS top_failed_value,
       ifnull(max(n) FILTER (lost), 0) AS top_failed_count
FROM parsed_columns
LEFT JOIN counted USING (raw_table, nth)
GROUP BY ALL
