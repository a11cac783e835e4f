WITH r AS (SELECT *, CAST(date AS DATE) AS day FROM fact_rows),
weeks AS (
  SELECT CAST(unnest(generate_series(date_trunc('week', min(day)), date_trunc('week', max(day)), INTERVAL 7 DAY)) AS DATE) AS w
  FROM r),
roles AS (
  SELECT w AS period_start, 'current' AS role, w AS lo, CAST(w + 6 AS DATE) AS hi FROM weeks
  UNION ALL SELECT w, 'previous', CAST(w - 7 AS DATE), CAST(w - 1 AS DATE) FROM weeks
  UNION ALL SELECT w, 'yoy', CAST(w - INTERVAL 1 YEAR AS DATE), CAST(CAST(w + 6 AS DATE) - INTERVAL 1 YEAR AS DATE) FROM weeks),
j AS (SELECT roles.period_start, roles.role, r.* FROM roles JOIN r ON r.day BETWEEN roles.lo AND roles.hi),
x AS (
  SELECT period_start, channel,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'current'), 0) AS sales_qty,
    coalesce(sum(sales_amount) FILTER (WHERE role = 'current'), 0) AS sales_amount,
    coalesce(sum(purchase_qty) FILTER (WHERE role = 'current'), 0) AS purchase_qty,
    count(DISTINCT day) FILTER (WHERE role = 'current') AS active_days,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'previous'), 0) AS previous_sales_qty,
    coalesce(sum(sales_qty) FILTER (WHERE role = 'yoy'), 0) AS yoy_sales_qty
  FROM j GROUP BY period_start, channel)
SELECT *,
  CASE WHEN previous_sales_qty = 0 THEN 0.0 ELSE (CAST(sales_qty AS DOUBLE) - CAST(previous_sales_qty AS DOUBLE)) / CAST(previous_sales_qty AS DOUBLE) END AS qty_change,
  CASE WHEN yoy_sales_qty = 0 THEN 0.0 ELSE (CAST(sales_qty AS DOUBLE) - CAST(yoy_sales_qty AS DOUBLE)) / CAST(yoy_sales_qty AS DOUBLE) END AS yoy_qty_change,
  CASE WHEN sales_qty = 0 THEN 0.0 ELSE CAST(purchase_qty AS DOUBLE) / CAST(sales_qty AS DOUBLE) END AS purchase_sales_ratio
FROM x
