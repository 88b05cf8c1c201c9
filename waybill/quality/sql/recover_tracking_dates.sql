WITH cells AS (
    SELECT @digits_only(shipment_ref) AS shipment_ref_standardized, order_ref AS sales_document_id,
           unnest(['ship_date', 'planned_delivery_date', 'actual_delivery_date']) AS column_name,
           unnest([ship_date, planned_delivery_date, actual_delivery_date]) AS raw_value
    FROM transportation_tracking
), tried AS (
    SELECT *, trim(raw_value, ' ') AS text,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?') THEN 'slash'
                WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?( 00:00:00)?') THEN 'iso'
                WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 'month_name'
                WHEN regexp_full_match(text, '\d{4}年\d\d?月\d\d?日') THEN 'kanji'
                WHEN regexp_full_match(text, '\d{8}') THEN 'compact' END AS shape,
           if(regexp_matches(text, '^\d{4}'),
              try_strptime(text, ['%Y/%m/%d', '%Y-%m-%d', '%Y-%m-%d 00:00:00', '%Y年%m月%d日',
                                  '%Y%m%d']),
              try_strptime(text, ['%m/%d/%Y', '%d-%b-%Y']))::DATE AS day
    FROM cells
    WHERE raw_value IS NOT NULL AND @sheet_date(raw_value) IS NULL
)
SELECT shipment_ref_standardized, sales_document_id, column_name, raw_value,
       if(year(day) > 0, shape, NULL) AS style,
       if(style IS NOT NULL, day, NULL) AS recovered_date
FROM tried
