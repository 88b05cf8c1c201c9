CASE WHEN regexp_full_match($value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN TRY_CAST(TRY_CAST(trim($value, ' ') AS DECIMAL(38, 18)) AS BIGINT) END
