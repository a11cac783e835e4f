SELECT * FROM fact_rows
WHERE CAST(date AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-10'
  AND channel IN ('盒马', '小象')
