SELECT source_file, channel, data_type, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT sku_id) AS sku_count
FROM fact_rows GROUP BY source_file, channel, data_type
