nullif(ltrim(translate(regexp_replace($value, '[ \x{3000}]', '', 'g'),
                       '０１２３４５６７８９', '0123456789'), '0'), '')
