WITH r AS (SELECT *, CAST(date AS DATE) AS day FROM fact_rows),
c AS (SELECT * FROM r WHERE day BETWEEN DATE '2026-06-08' AND DATE '2026-06-10'),
p AS (SELECT * FROM r WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-07'),
ch AS (SELECT channel FROM c UNION SELECT channel FROM p),
x AS (SELECT ch.channel,
  coalesce((SELECT sum(sales_qty) FROM c WHERE c.channel = ch.channel), 0) AS current_week_qty,
  coalesce((SELECT sum(sales_amount) FROM c WHERE c.channel = ch.channel), 0) AS current_week_amount,
  coalesce((SELECT sum(purchase_qty) FROM c WHERE c.channel = ch.channel), 0) AS current_week_purchase_qty,
  (SELECT count(DISTINCT day) FROM c WHERE c.channel = ch.channel) AS current_week_days,
  coalesce((SELECT sum(sales_qty) FROM p WHERE p.channel = ch.channel), 0) AS previous_week_qty,
  coalesce((SELECT sum(sales_amount) FROM p WHERE p.channel = ch.channel), 0) AS previous_week_amount,
  coalesce((SELECT sum(purchase_qty) FROM p WHERE p.channel = ch.channel), 0) AS previous_week_purchase_qty,
  (SELECT count(DISTINCT day) FROM p WHERE p.channel = ch.channel) AS previous_week_days
FROM ch)
SELECT *, CAST(current_week_qty AS DOUBLE) / 3 * 7 AS forecast_week_qty,
  CASE WHEN previous_week_qty = 0 THEN 0.0
       ELSE (CAST(current_week_qty AS DOUBLE) - CAST(previous_week_qty AS DOUBLE)) / CAST(previous_week_qty AS DOUBLE) END AS week_qty_change
FROM x
