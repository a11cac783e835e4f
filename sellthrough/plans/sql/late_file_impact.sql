WITH f AS (
  SELECT date, channel, data_type, sku_id, sku_name, city, store, sales_qty, sales_amount, purchase_qty, stock_qty,
         CAST(min(l.uploaded_at AT TIME ZONE 'UTC') AS DATE) AS arrived
  FROM (SELECT r.*, CAST(g.uploaded_at AS TIMESTAMPTZ) AS uploaded_at FROM fact_rows r LEFT JOIN ledger g ON g.file_id = r.file_id) l GROUP BY ALL),
p AS (
  SELECT 'day' AS grain, CAST(date AS DATE) AS period_start, CAST(date AS DATE) AS period_end, * FROM f
  UNION ALL SELECT 'week', CAST(date_trunc('week', date) AS DATE), CAST(date_trunc('week', date) AS DATE) + 6, * FROM f
  UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), last_day(date), * FROM f),
d AS (
  SELECT *, coalesce(greatest(arrived - period_end, 0), 0) AS delay_days FROM p
  WHERE period_end <= (SELECT CAST(max(date) AS DATE) FROM fact_rows)),
s AS (
  SELECT grain, period_start, channel, delay_days, sum(sales_qty) AS q, sum(sales_amount) AS a, sum(purchase_qty) AS b
  FROM (SELECT grain, period_start, channel, delay_days, sales_qty, sales_amount, purchase_qty FROM d
        UNION ALL SELECT DISTINCT grain, period_start, channel, 0, 0, 0, 0 FROM d) GROUP BY ALL)
SELECT grain, period_start, channel, CAST(delay_days AS INT) AS delay_days, CAST(q AS DECIMAL(28,4)) AS sales_qty,
       CAST(a AS DECIMAL(28,4)) AS sales_amount, CAST(b AS DECIMAL(28,4)) AS purchase_qty,
       CASE WHEN sum(q) OVER w = 0 THEN 0.0::DOUBLE
            ELSE coalesce(sum(q) OVER (w ORDER BY delay_days DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
                 / (sum(q) OVER w)::DOUBLE END AS missing_share
FROM s WINDOW w AS (PARTITION BY grain, period_start, channel)
