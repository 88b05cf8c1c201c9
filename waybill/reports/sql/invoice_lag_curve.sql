WITH shipments AS (
    SELECT shipment_ref_standardized, max(actual_delivery_date) AS delivered,
           min(standard_carrier_code) AS carrier_id,
           (SELECT max(posting_date) FROM stg_carrier_invoices) AS as_of
    FROM stg_shipments LEFT JOIN carrier_mapping ON carrier_raw = raw_carrier_name
    WHERE shipment_ref_standardized <> ''
    GROUP BY shipment_ref_standardized
), postings AS (
    SELECT shipment_ref_standardized, min(posting_date) AS posted
    FROM stg_carrier_invoices
    GROUP BY ALL
), waits AS (
    SELECT carrier_id, posted, greatest(ifnull(posted, as_of) - delivered, 0)::INT AS days
    FROM shipments LEFT JOIN postings USING (shipment_ref_standardized)
    WHERE delivered <= as_of
), steps AS (
    SELECT carrier_id, days AS lag_days,
           (SELECT count(*) FROM waits AS other
            WHERE other.carrier_id IS NOT DISTINCT FROM own.carrier_id AND other.days >= own.days
           ) AS waiting,
           count(*) AS invoiced
    FROM waits AS own
    WHERE posted IS NOT NULL
    GROUP BY carrier_id, days
)
SELECT *, 1 - product(1 - invoiced / waiting) OVER (PARTITION BY carrier_id ORDER BY lag_days)
          AS invoiced_share
FROM steps
