SELECT raw_carrier_name,
       list_sort(list(DISTINCT r.standard_carrier_code)) AS codes,
       any_value(c.standard_carrier_code) AS chosen_code,
       (SELECT count(*) FROM transportation_tracking WHERE carrier = raw_carrier_name)
           AS shipment_rows
FROM carrier_sheet_records r
JOIN clean_carrier_lookup c USING (raw_carrier_name)
GROUP BY raw_carrier_name
HAVING len(codes) > 1
