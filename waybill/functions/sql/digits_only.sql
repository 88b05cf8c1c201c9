regexp_replace($value, '[^0-9]', '', 'g')
