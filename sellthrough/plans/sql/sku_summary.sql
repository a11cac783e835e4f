WITH ops AS (SELECT * FROM fact_rows WHERE data_type <> 'purchase'),
latest AS (SELECT channel, sku_id, max(date) AS date FROM ops GROUP BY channel, sku_id),
snap AS (SELECT ops.* FROM ops JOIN latest ON ops.channel = latest.channel AND ops.sku_id = latest.sku_id AND ops.date = latest.date),
stock AS (SELECT channel, sku_id, sum(stock_qty) AS s FROM snap GROUP BY channel, sku_id),
per AS (
  SELECT channel, sku_id, sku_name, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
         sum(purchase_qty) AS purchase_qty, count(DISTINCT CAST(date AS DATE)) AS active_days,
         count(DISTINCT city) AS city_count
  FROM fact_rows GROUP BY channel, sku_id, sku_name)
SELECT per.*, coalesce(stock.s, 0) AS latest_stock
FROM per LEFT JOIN stock ON per.channel = stock.channel AND per.sku_id = stock.sku_id
