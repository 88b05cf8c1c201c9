WITH split AS (
    SELECT line_no,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM carrier_mapping_sheet
)
SELECT cells[1] AS raw_carrier_name, cells[2] AS standard_carrier_code,
       cells[3] AS standard_carrier_name, cells[4] AS active_flag, line_no
FROM split
WHERE len(cells) = 4 AND cells[1] <> 'raw_carrier_name' AND cells[2] IS NOT NULL
