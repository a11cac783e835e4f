WITH periods(grain, role, s, e) AS (VALUES
  ('day', 'current', DATE '2026-06-10', DATE '2026-06-10'), ('day', 'previous', DATE '2026-06-09', DATE '2026-06-09'),
  ('day', 'yoy', DATE '2025-06-10', DATE '2025-06-10'),
  ('week', 'current', DATE '2026-06-08', DATE '2026-06-14'), ('week', 'previous', DATE '2026-06-01', DATE '2026-06-07'),
  ('week', 'yoy', DATE '2025-06-08', DATE '2025-06-14'),
  ('month', 'current', DATE '2026-06-01', DATE '2026-06-30'), ('month', 'previous', DATE '2026-05-01', DATE '2026-05-31'),
  ('month', 'yoy', DATE '2025-06-01', DATE '2025-06-30')),
tagged AS (SELECT p.grain, p.role, f.*, CAST(f.date AS DATE) AS day FROM fact_rows f JOIN periods p ON CAST(f.date AS DATE) BETWEEN p.s AND p.e),
cmp AS (
  SELECT grain, channel,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'current'), 0) AS sales_qty,
    coalesce(sum(sales_amount) FILTER (WHERE role = 'current'), 0) AS sales_amount,
    coalesce(sum(purchase_qty) FILTER (WHERE role = 'current'), 0) AS purchase_qty,
    count(DISTINCT day) FILTER (WHERE role = 'current') AS active_days,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'previous'), 0) AS previous_sales_qty,
    coalesce(sum(sales_amount) FILTER (WHERE role = 'previous'), 0) AS previous_sales_amount,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'yoy'), 0) AS yoy_sales_qty,
    coalesce(sum(sales_amount) FILTER (WHERE role = 'yoy'), 0) AS yoy_sales_amount
  FROM tagged GROUP BY grain, channel),
compare AS (
  SELECT *,
    CASE WHEN previous_sales_qty = 0 THEN 0.0 ELSE (CAST(sales_qty AS DOUBLE) - CAST(previous_sales_qty AS DOUBLE)) / CAST(previous_sales_qty AS DOUBLE) END AS qty_change,
    CASE WHEN yoy_sales_qty = 0 THEN 0.0 ELSE (CAST(sales_qty AS DOUBLE) - CAST(yoy_sales_qty AS DOUBLE)) / CAST(yoy_sales_qty AS DOUBLE) END AS yoy_qty_change,
    CASE WHEN sales_qty = 0 THEN 0.0 ELSE CAST(purchase_qty AS DOUBLE) / CAST(sales_qty AS DOUBLE) END AS purchase_sales_ratio
  FROM cmp)
SELECT * FROM compare
