SELECT CAST(date AS DATE) AS day, sum(sales_qty) AS sales_qty FROM fact_rows
WHERE CAST(date AS DATE) <= DATE '2026-06-10' GROUP BY 1 ORDER BY day DESC LIMIT 3
