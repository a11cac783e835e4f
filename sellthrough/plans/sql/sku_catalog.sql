SELECT sku_id, sku_name, sku_name || ' · ' || sku_id AS label
FROM (SELECT DISTINCT sku_id, sku_name FROM fact_rows)
ORDER BY label, sku_id
