WITH per_file AS (
  SELECT file_id, count(sku_id) > 0 AS has_id, count(sku_name) > 0 AS has_name,
         count(purchase_qty_text) > 0 AS has_pq
  FROM feed_lines GROUP BY file_id),
x AS (
  SELECT l.*, p.has_id, p.has_name, p.has_pq, g.file_name,
         regexp_replace(regexp_replace(coalesce(l.date_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') AS dt
  FROM feed_lines l JOIN per_file p ON l.file_id = p.file_id LEFT JOIN ledger g ON l.file_id = g.file_id),
y AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '\d{8}') THEN try_strptime(dt, '%Y%m%d')
         WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')
         WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(dt, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(dt, '%Y/%m/%d')
         WHEN regexp_full_match(dt, '\d{4}/\d{1,2}/\d{1,2} \d{2}:\d{2}:\d{2}') THEN try_strptime(dt, '%Y/%m/%d %H:%M:%S')
    END AS parsed,
    regexp_replace(coalesce(sku_id, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cid, regexp_replace(coalesce(sku_name, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cname, regexp_replace(coalesce(city, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ccity, regexp_replace(coalesce(store, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cstore
  FROM x),
z AS (
  SELECT file_id, CAST(parsed AS TIMESTAMP) AS date, channel, coalesce(file_name, channel) AS source_file, data_type,
    CASE WHEN has_id THEN cid WHEN has_name THEN cname ELSE 'TOTAL' END AS sku_id,
    CASE WHEN has_name THEN cname WHEN has_id THEN cid ELSE 'TOTAL' END AS sku_name,
    CASE WHEN ccity = '' THEN 'ALL_REGIONS' ELSE ccity END AS city,
    CASE WHEN cstore = '' THEN 'ALL_STORES' ELSE cstore END AS store,
    CASE WHEN data_type = 'purchase' THEN 0 ELSE coalesce(TRY_CAST(regexp_replace(coalesce(sales_qty_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)), 0) END AS sales_qty,
    CASE WHEN data_type = 'purchase' THEN 0 ELSE coalesce(TRY_CAST(regexp_replace(coalesce(sales_amount_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)), 0) END AS sales_amount,
    CASE WHEN data_type = 'purchase' AND NOT has_pq THEN coalesce(TRY_CAST(regexp_replace(coalesce(sales_qty_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)), 0) ELSE coalesce(TRY_CAST(regexp_replace(coalesce(purchase_qty_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)), 0) END AS purchase_qty,
    CASE WHEN data_type = 'purchase' THEN 0 ELSE coalesce(TRY_CAST(regexp_replace(coalesce(stock_qty_text, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,4)), 0) END AS stock_qty,
    data_type IN ('sales', 'sales_inventory') AND contains(channel, '盒马') AND cstore <> ''
      AND NOT contains(cstore, '店') AS depot
  FROM y)
SELECT DISTINCT file_id, date, channel, source_file, data_type, sku_id, sku_name, city, store,
       CAST(sales_qty AS DECIMAL(18,4)) AS sales_qty, CAST(sales_amount AS DECIMAL(18,4)) AS sales_amount,
       CAST(purchase_qty AS DECIMAL(18,4)) AS purchase_qty, CAST(stock_qty AS DECIMAL(18,4)) AS stock_qty
FROM z WHERE date IS NOT NULL AND NOT depot
