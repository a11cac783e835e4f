SELECT CAST(date AS DATE) AS day, channel, sum(sales_qty) AS sales_qty,
       sum(sales_amount) AS sales_amount, sum(purchase_qty) AS purchase_qty
FROM fact_rows GROUP BY 1, 2
