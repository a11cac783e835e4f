WITH one AS (SELECT * FROM fact_rows WHERE sku_id = '699999999999'),
ops AS (SELECT * FROM one WHERE data_type <> 'purchase'),
latest AS (SELECT channel, max(date) AS date FROM ops GROUP BY channel),
stock AS (SELECT ops.channel, city, sum(stock_qty) AS s FROM ops JOIN latest
          ON ops.channel = latest.channel AND ops.date = latest.date GROUP BY ops.channel, city),
flows AS (SELECT channel, city, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount
          FROM one GROUP BY channel, city)
SELECT flows.*, coalesce(stock.s, 0) AS latest_stock
FROM flows LEFT JOIN stock ON flows.channel = stock.channel AND flows.city = stock.city
ORDER BY sales_qty DESC, channel, city
