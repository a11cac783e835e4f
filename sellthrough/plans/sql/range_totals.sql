SELECT channel, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
       sum(purchase_qty) AS purchase_qty, count(DISTINCT CAST(date AS DATE)) AS active_days
FROM fact_rows
WHERE CAST(date AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-10'
GROUP BY channel
