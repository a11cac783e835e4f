WITH r AS (SELECT *, CAST(date AS DATE) AS day, CAST(date_trunc('week', date) AS DATE) AS week_start
           FROM fact_rows WHERE CAST(date AS DATE) <= DATE '2026-06-10'),
w AS (SELECT DISTINCT week_start FROM r ORDER BY week_start DESC LIMIT 4)
SELECT week_start, channel, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
       sum(purchase_qty) AS purchase_qty, count(DISTINCT day) AS active_days
FROM r WHERE week_start IN (SELECT week_start FROM w) GROUP BY week_start, channel
