CASE WHEN regexp_matches($value, '^0000/|/0000$') THEN NULL
     WHEN regexp_full_match($value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime($value, '%m/%d/%Y')::DATE
     WHEN regexp_full_match($value, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
         THEN try_strptime($value, '%Y/%m/%d')::DATE
     WHEN @whole_number($value) BETWEEN 1 AND 2958465
         THEN DATE '1899-12-30' + @whole_number($value)::INTEGER END
