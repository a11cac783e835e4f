WITH prev AS (SELECT max(CAST(date AS DATE)) AS previous_day FROM fact_rows WHERE CAST(date AS DATE) < DATE '2026-06-10'),
today AS (SELECT channel, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
                 sum(purchase_qty) AS purchase_qty, sum(stock_qty) AS stock_qty
          FROM fact_rows WHERE CAST(date AS DATE) = DATE '2026-06-10' GROUP BY channel),
pq AS (SELECT channel, sum(sales_qty) AS q FROM fact_rows, prev WHERE CAST(date AS DATE) = prev.previous_day GROUP BY channel),
dod AS (
  SELECT today.*, prev.previous_day, coalesce(pq.q, 0) AS previous_sales_qty,
         CASE WHEN coalesce(pq.q, 0) = 0 THEN 0.0
              ELSE (CAST(today.sales_qty AS DOUBLE) - CAST(pq.q AS DOUBLE)) / CAST(pq.q AS DOUBLE) END AS qty_change
  FROM today CROSS JOIN prev LEFT JOIN pq ON today.channel = pq.channel)
SELECT * FROM dod
