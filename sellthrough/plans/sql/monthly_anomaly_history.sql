WITH recs AS (
  SELECT date, channel, sku_id, sku_name, sum(sales_qty) AS sales_qty, sum(stock_qty) AS stock_qty
  FROM fact_rows WHERE data_type <> 'purchase' GROUP BY date, channel, sku_id, sku_name),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM fact_rows),
ends AS (SELECT CAST(last_day(m) AS DATE) AS e FROM months),
t_in AS (SELECT e, max(date) AS t FROM ends JOIN recs ON CAST(recs.date AS DATE) <= e GROUP BY e),
hist AS (
  SELECT t_in.e, r.channel, r.sku_id, avg(CAST(r.sales_qty AS DOUBLE)) AS a
  FROM t_in JOIN recs r ON r.date < t_in.t GROUP BY t_in.e, r.channel, r.sku_id),
b0 AS (
  SELECT t_in.e AS as_of, r.channel, r.sku_id, r.sku_name, r.sales_qty, r.stock_qty,
         coalesce(h.a, CAST(r.sales_qty AS DOUBLE)) AS avg_sales_qty
  FROM t_in JOIN recs r ON r.date = t_in.t
  LEFT JOIN hist h ON h.e = t_in.e AND h.channel = r.channel AND h.sku_id = r.sku_id),
baseline AS (
  SELECT *, CASE WHEN avg_sales_qty = 0 THEN 0.0
                 ELSE (CAST(sales_qty AS DOUBLE) - avg_sales_qty) / avg_sales_qty END AS sales_change
  FROM b0),
flagged AS (SELECT *, CASE WHEN stock_qty <= 0 AND sales_qty > 0 THEN 'stockout'
            WHEN stock_qty < greatest(2 * sales_qty, 5) THEN 'low_cover'
            WHEN sales_change <= -0.3 THEN 'sales_drop'
            WHEN sales_change >= 0.5 THEN 'sales_spike' END AS issue FROM baseline)
SELECT as_of, channel, sku_id, sku_name, sales_qty, stock_qty, avg_sales_qty, sales_change, issue
FROM flagged WHERE issue IS NOT NULL
