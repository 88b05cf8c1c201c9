WITH unknown AS (
    SELECT carrier AS carrier_raw, count(*) AS shipment_rows, @folded_name(carrier) AS folded
    FROM transportation_tracking ANTI JOIN carrier_mapping ON carrier = raw_carrier_name
    WHERE carrier IS NOT NULL
    GROUP BY carrier
), compared AS (
    -- DuckDB measures edit distance in bytes, so each pair is first respelt in one-byte letters.
    SELECT carrier_raw, raw_carrier_name, standard_carrier_code,
           regexp_extract_all(folded, '(?s).') AS a,
           regexp_extract_all(@folded_name(raw_carrier_name), '(?s).') AS b
    FROM unknown JOIN carrier_mapping ON standard_carrier_code IS NOT NULL
), near AS (
    SELECT DISTINCT ON (carrier_raw)
           carrier_raw, raw_carrier_name AS matched_name,
           standard_carrier_code AS suggested_carrier_id,
           levenshtein(array_to_string([chr(list_position(a || b, c)) FOR c IN a] || [''], ''),
                       array_to_string([chr(list_position(a || b, c)) FOR c IN b] || [''], '')
           )::INTEGER AS distance
    FROM compared
    WHERE 3 * distance <= greatest(len(a), len(b))
    ORDER BY carrier_raw, distance, matched_name
)
SELECT carrier_raw, shipment_rows, matched_name, suggested_carrier_id, distance
FROM unknown LEFT JOIN near USING (carrier_raw)
