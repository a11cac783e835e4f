SELECT source_file, channel, sku_name, count(*) AS row_count, sum(sales_qty) AS sales_qty,
       sum(sales_amount) AS sales_amount
FROM fact_rows GROUP BY source_file, channel, sku_name
ORDER BY source_file, sales_qty DESC, channel, sku_name
