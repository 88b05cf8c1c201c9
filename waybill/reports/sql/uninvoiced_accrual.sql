WITH shipped AS (
    SELECT carrier_id, ship_date, freight_cost_jpy,
           (SELECT min(posting_date) FROM stg_carrier_invoices i
            WHERE i.shipment_ref_standardized = f.shipment_ref_standardized) AS settled_on
    FROM fact_with_staged_columns f
), month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(ship_date)), max(ship_date),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM shipped
)
SELECT month_end, carrier_id, count(*) AS open_shipments,
       ifnull(sum(freight_cost_jpy), 0)::BIGINT AS accrued_jpy,
       ifnull(sum(freight_cost_jpy) FILTER (month_end - ship_date > 60), 0)::BIGINT
           AS over_60_days_jpy
FROM shipped
JOIN month_ends ON ship_date <= month_end AND (settled_on <= month_end) IS NOT TRUE
GROUP BY ALL
