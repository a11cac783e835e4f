WITH periods(grain, role, s, e) AS (VALUES
  ('day', 'current', DATE '2026-06-10', DATE '2026-06-10'), ('day', 'previous', DATE '2026-06-09', DATE '2026-06-09'),
  ('day', 'yoy', DATE '2025-06-10', DATE '2025-06-10'),
  ('week', 'current', DATE '2026-06-08', DATE '2026-06-14'), ('week', 'previous', DATE '2026-06-01', DATE '2026-06-07'),
  ('week', 'yoy', DATE '2025-06-08', DATE '2025-06-14'),
  ('month', 'current', DATE '2026-06-01', DATE '2026-06-30'), ('month', 'previous', DATE '2026-05-01', DATE '2026-05-31'),
  ('month', 'yoy', DATE '2025-06-01', DATE '2025-06-30')),
tagged AS (SELECT p.grain, p.role, f.*, CAST(f.date AS DATE) AS day FROM fact_rows f JOIN periods p ON CAST(f.date AS DATE) BETWEEN p.s AND p.e),
cur AS (SELECT * FROM tagged WHERE role = 'current'),
flows AS (SELECT grain, channel, sku_id, sku_name, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
                 sum(purchase_qty) AS purchase_qty FROM cur GROUP BY ALL),
ops AS (SELECT * FROM cur WHERE data_type <> 'purchase'),
lt AS (SELECT grain, channel, sku_id, max(date) AS date FROM ops GROUP BY ALL),
snap AS (SELECT ops.* FROM ops JOIN lt ON ops.grain = lt.grain AND ops.channel = lt.channel AND ops.sku_id = lt.sku_id AND ops.date = lt.date),
stock AS (SELECT grain, channel, sku_id, sum(stock_qty) AS s FROM snap GROUP BY ALL),
contrib AS (
  SELECT f.*, coalesce(stock.s, 0) AS stock_qty, f.purchase_qty - f.sales_qty AS purchase_sales_gap
  FROM flows f LEFT JOIN stock ON f.grain = stock.grain AND f.channel = stock.channel AND f.sku_id = stock.sku_id)
SELECT grain, channel, sku_id, sku_name, sum(stock_qty) AS stock_qty, sum(sales_qty) AS latest_sales_qty
FROM snap GROUP BY ALL ORDER BY stock_qty, channel, sku_id, sku_name
