WITH ops AS (SELECT * FROM fact_rows WHERE data_type <> 'purchase'),
latest AS (SELECT channel, sku_id, max(date) AS date FROM ops GROUP BY channel, sku_id),
snap AS (SELECT ops.* FROM ops JOIN latest ON ops.channel = latest.channel AND ops.sku_id = latest.sku_id AND ops.date = latest.date)
SELECT coalesce(sum(sales_qty), 0) AS sales_qty, coalesce(sum(sales_amount), 0) AS sales_amount,
       coalesce(sum(purchase_qty), 0) AS purchase_qty,
       count(DISTINCT sku_id) AS sku_count, count(DISTINCT channel) AS channel_count,
       count(DISTINCT city) FILTER (WHERE city <> 'ALL_REGIONS') AS city_count,
       (SELECT coalesce(sum(stock_qty), 0) FROM snap) AS latest_stock
FROM fact_rows
