WITH r AS (SELECT *, CAST(date AS DATE) AS day FROM fact_rows),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM r),
roles AS (
  SELECT m AS period_start, 'current' AS role, m AS lo, last_day(m) AS hi FROM months
  UNION ALL SELECT m, 'previous', CAST(m - INTERVAL 1 MONTH AS DATE), CAST(m - 1 AS DATE) FROM months
  UNION ALL SELECT m, 'yoy', CAST(m - INTERVAL 1 YEAR AS DATE), CAST(last_day(m) - INTERVAL 1 YEAR AS DATE) FROM months),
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
