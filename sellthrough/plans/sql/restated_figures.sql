WITH once AS (SELECT DISTINCT file_id, date, channel, data_type, sku_id, sku_name, city, store, sales_qty, sales_amount, purchase_qty, stock_qty FROM fact_rows),
sums AS (
  SELECT date, channel, data_type, sku_id, sku_name, city, store, file_id, sum(sales_qty) AS s, sum(sales_amount) AS a, sum(purchase_qty) AS p, sum(stock_qty) AS k
  FROM once GROUP BY ALL),
steps AS (
  SELECT sums.*, lag(sums.file_id) OVER w AS previous_file_id, s - lag(s) OVER w AS ds, a - lag(a) OVER w AS da,
         p - lag(p) OVER w AS dp, k - lag(k) OVER w AS dk
  FROM sums LEFT JOIN ledger l ON sums.file_id = l.file_id
  WINDOW w AS (PARTITION BY date, channel, data_type, sku_id, sku_name, city, store ORDER BY l.uploaded_at NULLS FIRST, sums.file_id))
SELECT date, channel, data_type, sku_id, sku_name, city, store, file_id, previous_file_id, ds AS sales_qty_change,
       da AS sales_amount_change, dp AS purchase_qty_change, dk AS stock_qty_change
FROM steps WHERE previous_file_id IS NOT NULL AND (ds <> 0 OR da <> 0 OR dp <> 0 OR dk <> 0)
