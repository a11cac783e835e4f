WITH recs AS (
  SELECT date, channel, sku_id, sku_name, sum(sales_qty) AS sales_qty, sum(stock_qty) AS stock_qty
  FROM fact_rows WHERE data_type <> 'purchase' AND CAST(date AS DATE) <= DATE '2026-06-10'
  GROUP BY date, channel, sku_id, sku_name),
t AS (SELECT max(date) AS t FROM recs),
hist AS (SELECT channel, sku_id, avg(CAST(sales_qty AS DOUBLE)) AS a
         FROM recs JOIN t ON recs.date < t.t GROUP BY channel, sku_id),
b0 AS (
  SELECT r.date, r.channel, r.sku_id, r.sku_name, r.sales_qty, r.stock_qty,
         coalesce(h.a, CAST(r.sales_qty AS DOUBLE)) AS avg_sales_qty
  FROM recs r JOIN t ON r.date = t.t
  LEFT JOIN hist h ON r.channel = h.channel AND r.sku_id = h.sku_id),
baseline AS (
  SELECT *, CASE WHEN avg_sales_qty = 0 THEN 0.0
                 ELSE (CAST(sales_qty AS DOUBLE) - avg_sales_qty) / avg_sales_qty END AS sales_change
  FROM b0),
flagged AS (SELECT *, CASE WHEN stock_qty <= 0 AND sales_qty > 0 THEN 'stockout'
            WHEN stock_qty < greatest(2 * sales_qty, 5) THEN 'low_cover'
            WHEN sales_change <= -0.3 THEN 'sales_drop'
            WHEN sales_change >= 0.5 THEN 'sales_spike' END AS issue FROM baseline),
anomalies AS (
  SELECT channel, sku_id, sku_name, sales_qty, avg_sales_qty, stock_qty, sales_change, issue,
         CASE issue WHEN 'stockout' THEN 'restock_now' WHEN 'low_cover' THEN 'plan_replenishment'
                    WHEN 'sales_drop' THEN 'check_price_promotion_listing' ELSE 'check_cause_and_stock' END AS action
  FROM flagged WHERE issue IS NOT NULL),
first_n AS (SELECT * FROM anomalies ORDER BY channel, sku_id, sku_name LIMIT 20)
SELECT channel, sku_id, sku_name, issue,
       CASE issue WHEN 'stockout' THEN 'P0' WHEN 'low_cover' THEN 'P1' ELSE 'P2' END AS priority,
       CAST(DATE '2026-06-10' + CASE issue WHEN 'stockout' THEN 1 WHEN 'low_cover' THEN 2 ELSE 3 END AS DATE) AS due_date,
       'unassigned' AS owner, 'open' AS status
FROM first_n
