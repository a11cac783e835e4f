WITH x AS (SELECT file_id, size_bytes, lower(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(?s:.+)(\.[^.]*)$', 1)) AS sfx FROM ledger),
r AS (SELECT file_id, CASE WHEN sfx NOT IN ('.csv', '.xls', '.xlsx') THEN 'bad_suffix'
                          WHEN size_bytes <= 0 THEN 'empty' WHEN size_bytes > 209715200 THEN 'too_large' END AS reject_reason
      FROM x)
SELECT file_id, reject_reason IS NULL AS admitted, reject_reason FROM r
