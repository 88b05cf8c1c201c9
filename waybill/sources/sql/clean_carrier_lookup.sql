SELECT DISTINCT ON (raw_carrier_name) * EXCLUDE (support)
FROM (
    SELECT *, count(DISTINCT raw_carrier_name)
                  OVER (PARTITION BY standard_carrier_code, standard_carrier_name) AS support
    FROM carrier_sheet_records
)
ORDER BY raw_carrier_name, support DESC, standard_carrier_code, line_no
