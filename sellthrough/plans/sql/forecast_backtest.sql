WITH d AS (SELECT channel, CAST(date AS DATE) AS day, sum(sales_qty) AS q FROM fact_rows GROUP BY ALL),
months AS (
  SELECT m, CAST(last_day(m) AS DATE) AS e FROM (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS DATE) AS m FROM d)
  WHERE last_day(m) <= (SELECT max(day) FROM d)),
cal AS (
  SELECT m, e, CAST(unnest(generate_series(m, e, INTERVAL 1 DAY)) AS DATE) AS day FROM months),
cover AS (
  SELECT m, e, day, greatest((SELECT count(DISTINCT x.day) FROM d x WHERE x.day BETWEEN cal.m AND cal.day), 1) AS c FROM cal),
actual AS (
  SELECT channel, m, e, sum(q) AS actual FROM d JOIN months ON day BETWEEN m AND e GROUP BY ALL HAVING sum(q) > 0),
tried AS (
  SELECT a.channel, dayofmonth(c.day) AS k, CAST(a.actual AS DOUBLE) AS actual,
         coalesce((SELECT sum(q) FROM d WHERE d.channel = a.channel AND d.day BETWEEN c.m AND c.day), 0)::DOUBLE
           / c.c * dayofmonth(c.e) AS forecast
  FROM actual a JOIN cover c ON a.m = c.m)
SELECT channel, CAST(k AS INT) AS day_of_month, count(*) AS months, avg((forecast - actual) / actual) AS mean_error,
       avg(abs((forecast - actual) / actual)) AS mean_abs_error
FROM tried GROUP BY channel, k
