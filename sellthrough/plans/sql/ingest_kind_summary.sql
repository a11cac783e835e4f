SELECT owner_id, count(*) FILTER (WHERE upload_kind = 'sales') AS sales_files,
       count(*) FILTER (WHERE upload_kind = 'purchase') AS purchase_files,
       count(*) FILTER (WHERE upload_kind NOT IN ('sales', 'purchase')) AS auto_files,
       count(*) AS total_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM ledger GROUP BY owner_id
