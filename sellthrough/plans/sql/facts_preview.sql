SELECT CAST(row_number() OVER (ORDER BY l.uploaded_at NULLS LAST, f.file_id, date, channel, sku_id, sku_name, city, store,
                                  sales_qty, sales_amount, purchase_qty, stock_qty) AS INTEGER) AS row_no,
       f.*
FROM fact_rows f LEFT JOIN ledger l ON f.file_id = l.file_id
ORDER BY row_no LIMIT 500
