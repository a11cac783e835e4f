SELECT channel, sku_id, sku_name, sum(sales_qty) AS sales_qty, sum(sales_amount) AS sales_amount,
       sum(purchase_qty) AS purchase_qty, sum(stock_qty) AS stock_qty
FROM fact_rows WHERE CAST(date AS DATE) = DATE '2026-06-10'
GROUP BY channel, sku_id, sku_name
ORDER BY sales_qty DESC, channel, sku_id, sku_name
