WITH days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM fact_rows),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM days),
d AS (SELECT 'day' AS grain, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period_start FROM span WHERE lo IS NOT NULL),
w AS (SELECT 'week' AS grain, CAST(unnest(generate_series(date_trunc('week', lo), date_trunc('week', hi), INTERVAL 7 DAY)) AS DATE) FROM span WHERE lo IS NOT NULL),
m AS (SELECT 'month' AS grain, CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) FROM span WHERE lo IS NOT NULL),
p AS (SELECT * FROM d UNION ALL SELECT * FROM w UNION ALL SELECT * FROM m)
SELECT grain, period_start,
       CAST(CASE grain WHEN 'day' THEN period_start WHEN 'week' THEN period_start + 6 ELSE last_day(period_start) END AS DATE) AS period_end,
       EXISTS (SELECT 1 FROM days WHERE days.day BETWEEN p.period_start AND
               CASE grain WHEN 'day' THEN period_start WHEN 'week' THEN period_start + 6 ELSE last_day(period_start) END) AS has_data
FROM p ORDER BY grain, period_start DESC
