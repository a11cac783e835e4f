WITH x AS (
  SELECT file_id, size_bytes, lower(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(?s:.+)(\.[^.]*)$', 1)) AS sfx,
         regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1),
                        '[^A-Za-z0-9._\-\x{4E00}-\x{9FFF}]+', '_', 'g'), '^[._]+|[._]+$', '', 'g') AS safe
  FROM ledger)
SELECT file_id, CASE WHEN safe = '' THEN 'uploaded_file' ELSE safe END AS safe_name,
       CASE WHEN sfx = '.csv' THEN 'CSV' WHEN sfx IN ('.xls', '.xlsx') THEN 'XLS'
            WHEN sfx IN ('.doc', '.docx') THEN 'DOC' ELSE 'FILE' END AS type_tag,
       CASE WHEN size_bytes >= 1048576 THEN printf('%.1fMB', round_even(size_bytes / 1048576.0, 1))
            WHEN size_bytes >= 1024 THEN printf('%.1fKB', round_even(size_bytes / 1024.0, 1))
            ELSE CAST(size_bytes AS VARCHAR) || 'B' END AS size_label
FROM x
