WITH f AS (
  SELECT r.channel, v.figure, CAST(r.date AS DATE) AS day, r.file_id, l.uploaded_at, l.owner_id
  FROM fact_rows r JOIN (VALUES ('sales', 'sales'), ('sales', 'sales_inventory'), ('stock', 'inventory'), ('stock', 'sales_inventory'))
    AS v(figure, data_type) ON r.data_type = v.data_type LEFT JOIN ledger l ON l.file_id = r.file_id),
d AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY channel, figure, day ORDER BY uploaded_at DESC NULLS LAST, file_id DESC) = 1),
n AS (
  SELECT *, coalesce(lead(day) OVER (PARTITION BY channel, figure ORDER BY day),
                     (SELECT CAST(max(date) AS DATE) + 1 FROM fact_rows)) AS next_day FROM d)
SELECT channel, figure, day + 1 AS first_day, next_day - 1 AS last_day, CAST(next_day - day - 1 AS INT) AS days,
       file_id AS last_file_id, owner_id
FROM n WHERE next_day > day + 1
