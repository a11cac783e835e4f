SELECT CAST(date AS DATE) AS day, channel, sum(sales_qty) AS sales_qty,
       sum(sales_amount) AS sales_amount, sum(purchase_qty) AS purchase_qty, sum(stock_qty) AS stock_qty
FROM fact_rows
WHERE CAST(date AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-06-10'
GROUP BY 1, 2
