SELECT code AS carrier_id, code AS carrier_name
FROM (SELECT standard_carrier_code AS code FROM carrier_mapping GROUP BY ALL)
