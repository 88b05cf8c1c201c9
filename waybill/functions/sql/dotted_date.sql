CASE WHEN regexp_full_match($value, ' *[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} *')
          AND NOT contains($value, '0000')
     THEN try_strptime(trim($value, ' '), '%d.%m.%Y')::DATE END
