WITH j AS (SELECT f.*, l.uploaded_at FROM fact_rows f LEFT JOIN ledger l ON f.file_id = l.file_id),
c AS (
  SELECT file_id, date, channel, source_file, data_type, sku_id, sku_name, city, store, sales_qty, sales_amount, purchase_qty, stock_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY date, channel, data_type, sku_id, sku_name, city, store, sales_qty, sales_amount, purchase_qty, stock_qty
                                 ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, source_file DESC) AS rn
    FROM j) WHERE rn = 1),
sold AS (SELECT * FROM c WHERE data_type IN ('sales', 'sales_inventory', 'settlement')
         AND (sales_qty <> 0 OR sales_amount <> 0)),
good AS (SELECT field, k FROM (SELECT 'id' AS field, regexp_replace(lower(regexp_replace(sku_id, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\n _-]', '', 'g') AS k FROM sold UNION SELECT 'name', regexp_replace(lower(regexp_replace(sku_name, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\n _-]', '', 'g') FROM sold)
         WHERE k NOT IN ('', 'total')),
flagged AS (
  SELECT *, (NOT EXISTS (SELECT 1 FROM sold)) OR regexp_replace(lower(regexp_replace(sku_id, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\n _-]', '', 'g') IN (SELECT k FROM good WHERE field = 'id')
            OR regexp_replace(lower(regexp_replace(sku_name, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[\n _-]', '', 'g') IN (SELECT k FROM good WHERE field = 'name') AS keep
  FROM c WHERE data_type = 'purchase'),
merged AS (
  SELECT * FROM c WHERE data_type <> 'purchase'
  UNION ALL SELECT file_id, date, channel, source_file, data_type, sku_id, sku_name, city, store, sales_qty, sales_amount, purchase_qty, stock_qty FROM flagged WHERE keep)
SELECT * FROM merged
