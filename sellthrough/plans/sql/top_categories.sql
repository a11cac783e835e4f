WITH ops AS (SELECT * FROM fact_rows WHERE data_type <> 'purchase'),
latest AS (SELECT channel, sku_id, max(date) AS date FROM ops GROUP BY channel, sku_id),
snap AS (SELECT ops.* FROM ops JOIN latest ON ops.channel = latest.channel AND ops.sku_id = latest.sku_id AND ops.date = latest.date),
s AS (SELECT coalesce(sum(abs(sales_qty)), 0) AS q, coalesce(sum(abs(sales_amount)), 0) AS a,
             coalesce(sum(abs(purchase_qty)), 0) AS p, coalesce(sum(abs(stock_qty)), 0) AS k FROM fact_rows),
cfg AS (
  SELECT c.category, c.preferred,
    CASE WHEN (c.preferred = 'sales_qty' AND q > 0) OR (c.preferred = 'sales_amount' AND a > 0)
              OR (c.preferred = 'stock_qty' AND k > 0) THEN c.preferred
         WHEN q > 0 THEN 'sales_qty' WHEN a > 0 THEN 'sales_amount' WHEN p > 0 THEN 'purchase_qty'
         WHEN k > 0 THEN 'stock_qty' ELSE c.preferred END AS metric
  FROM s, (VALUES ('channel', 'sales_qty'), ('city', 'sales_amount'), ('sku_name', 'stock_qty')) c(category, preferred)),
rows AS (
  SELECT 'all' AS src, * FROM fact_rows UNION ALL SELECT 'snap', * FROM snap),
v AS (
  SELECT cfg.category, cfg.metric,
    CASE cfg.category WHEN 'channel' THEN channel WHEN 'city' THEN city ELSE sku_name END AS raw,
    CASE cfg.metric WHEN 'sales_qty' THEN sales_qty WHEN 'sales_amount' THEN sales_amount
                    WHEN 'purchase_qty' THEN purchase_qty ELSE stock_qty END AS m
  FROM rows JOIN cfg ON (rows.src = 'snap') = (cfg.metric = 'stock_qty')),
g AS (
  SELECT category, metric,
    CASE WHEN regexp_replace(coalesce(raw, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'UNIDENTIFIED'
         ELSE regexp_replace(raw, '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS value,
    sum(m) AS total
  FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total DESC, value) AS rank FROM g)
SELECT category, metric, CAST(rank AS INTEGER) AS rank, value, total,
       abs(CAST(total AS DOUBLE)) / greatest(max(abs(CAST(total AS DOUBLE))) OVER (PARTITION BY category), 1.0) AS relative
FROM r WHERE rank <= 12
