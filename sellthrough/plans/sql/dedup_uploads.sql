WITH x AS (
  SELECT *, CASE WHEN upload_kind IN ('sales', 'purchase', 'auto') THEN upload_kind ELSE 'auto' END AS kind FROM ledger),
r AS (
  SELECT *, first_value(file_id) OVER (
      PARTITION BY owner_id, kind, content_digest,
                   CASE WHEN content_digest IS NULL THEN file_name END,
                   CASE WHEN content_digest IS NULL THEN size_bytes END
      ORDER BY uploaded_at, file_id) AS original_file_id
  FROM x)
SELECT file_id, owner_id, kind, original_file_id, file_id <> original_file_id AS is_duplicate FROM r
