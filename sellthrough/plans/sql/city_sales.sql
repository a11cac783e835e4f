SELECT channel, city, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount
FROM fact_rows GROUP BY channel, city ORDER BY channel, sales_qty DESC, city
