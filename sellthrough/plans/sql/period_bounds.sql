WITH days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM fact_rows),
b AS (
  SELECT day, 'day' AS grain, day AS ps, day AS pe, day - 1 AS qs, day - 1 AS qe FROM days
  UNION ALL
  SELECT day, 'week', CAST(date_trunc('week', day) AS DATE), CAST(date_trunc('week', day) AS DATE) + 6,
         CAST(date_trunc('week', day) AS DATE) - 7, CAST(date_trunc('week', day) AS DATE) - 1 FROM days
  UNION ALL
  SELECT day, 'month', CAST(date_trunc('month', day) AS DATE), CAST(last_day(day) AS DATE),
         CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', day) AS DATE) - 1 FROM days)
SELECT day, grain, CAST(ps AS DATE) AS period_start, CAST(pe AS DATE) AS period_end,
       CAST(qs AS DATE) AS previous_start, CAST(qe AS DATE) AS previous_end,
       CAST(ps - INTERVAL 1 YEAR AS DATE) AS yoy_start, CAST(pe - INTERVAL 1 YEAR AS DATE) AS yoy_end
FROM b
