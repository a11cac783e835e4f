SELECT field, value,
       regexp_replace(lower(regexp_replace(value, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\n _-]', '', 'g') AS match_key
FROM (SELECT DISTINCT 'sku_id' AS field, sku_id AS value FROM fact_rows
      UNION SELECT DISTINCT 'sku_name', sku_name FROM fact_rows)
