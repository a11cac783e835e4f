SELECT dimension, value, day, sum(sales_qty) AS sales_qty FROM (
  SELECT 'channel' AS dimension, channel AS value, CAST(date AS DATE) AS day, sales_qty FROM fact_rows
  UNION ALL SELECT 'source_file', source_file, CAST(date AS DATE), sales_qty FROM fact_rows
  UNION ALL SELECT 'sku_name', sku_name, CAST(date AS DATE), sales_qty FROM fact_rows
  UNION ALL SELECT 'city', city, CAST(date AS DATE), sales_qty FROM fact_rows)
GROUP BY dimension, value, day
