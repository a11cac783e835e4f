WITH ops AS (SELECT * FROM fact_rows WHERE data_type <> 'purchase'),
latest AS (SELECT channel, sku_id, max(date) AS date FROM ops GROUP BY channel, sku_id),
snap AS (SELECT ops.* FROM ops JOIN latest ON ops.channel = latest.channel AND ops.sku_id = latest.sku_id AND ops.date = latest.date),
stock AS (SELECT channel, sum(stock_qty) AS s FROM snap GROUP BY channel)
SELECT f.channel, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
       sum(purchase_qty) AS purchase_qty, count(DISTINCT sku_id) AS sku_count,
       count(DISTINCT city) FILTER (WHERE city <> 'ALL_REGIONS') AS city_count,
       coalesce(any_value(stock.s), 0) AS latest_stock
FROM fact_rows f LEFT JOIN stock ON f.channel = stock.channel
GROUP BY f.channel
