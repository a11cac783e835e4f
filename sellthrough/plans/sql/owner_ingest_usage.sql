SELECT o.owner_id, o.email, o.display_name, o.role, o.created_at,
       count(l.file_id) AS upload_count, CAST(coalesce(sum(l.size_bytes), 0) AS BIGINT) AS upload_bytes
FROM owners o LEFT JOIN ledger l ON o.owner_id = l.owner_id
GROUP BY ALL ORDER BY o.created_at DESC, o.owner_id
