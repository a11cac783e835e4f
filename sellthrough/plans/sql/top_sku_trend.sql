WITH r AS (SELECT * FROM fact_rows WHERE CAST(date AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-06-10'),
best AS (SELECT sku_id FROM r GROUP BY sku_id ORDER BY sum(sales_qty) DESC, sku_id LIMIT 8)
SELECT CAST(date AS DATE) AS day, sku_id, sku_name, sum(sales_qty) AS sales_qty
FROM r WHERE sku_id IN (SELECT sku_id FROM best)
GROUP BY 1, 2, 3
