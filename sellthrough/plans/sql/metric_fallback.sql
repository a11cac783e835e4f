WITH s AS (
  SELECT channel, coalesce(sum(abs(sales_qty)), 0) > 0 AS q, coalesce(sum(abs(sales_amount)), 0) > 0 AS a,
         coalesce(sum(abs(purchase_qty)), 0) > 0 AS p, coalesce(sum(abs(stock_qty)), 0) > 0 AS k
  FROM fact_rows GROUP BY channel),
x AS (
  SELECT channel, preferred,
    CASE WHEN (preferred = 'sales_qty' AND q) OR (preferred = 'sales_amount' AND a)
              OR (preferred = 'purchase_qty' AND p) OR (preferred = 'stock_qty' AND k) THEN preferred
         WHEN q THEN 'sales_qty' WHEN a THEN 'sales_amount' WHEN p THEN 'purchase_qty' WHEN k THEN 'stock_qty'
         ELSE preferred END AS metric,
    NOT (q OR a OR p OR k) AS no_data
  FROM s, (VALUES ('sales_qty'), ('sales_amount'), ('purchase_qty'), ('stock_qty')) v(preferred))
SELECT channel, preferred, metric, metric <> preferred AS fell_back, no_data FROM x
