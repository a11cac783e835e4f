WITH d AS (SELECT channel, CAST(date AS DATE) AS day, sum(sales_qty) AS sold FROM ({merge_facts}) WHERE date IS NOT NULL GROUP BY ALL),
l AS (SELECT max(day) AS last_day FROM d),
s AS (SELECT last_day, unnest([last_day - 27, last_day + 1]) AS start FROM l),
g AS (SELECT channel, last_day, start, start + CAST(i AS INT) AS day FROM (SELECT DISTINCT channel FROM d), s, range(28) t(i)),
r AS (
  SELECT c.channel, start, coalesce(sum(sold), 0)::DOUBLE
         / greatest((SELECT count(DISTINCT day) FROM d WHERE day BETWEEN start - 28 AND start - 1), 1) AS run_rate_qty
  FROM (SELECT DISTINCT channel FROM d) c CROSS JOIN s
  LEFT JOIN d ON d.channel IS NOT DISTINCT FROM c.channel AND d.day BETWEEN start - 28 AND start - 1
  GROUP BY c.channel, start)
SELECT g.channel, g.day, CASE WHEN g.day <= last_day THEN CAST(coalesce(sold, 0) AS DECIMAL(28,4)) END AS actual_qty, run_rate_qty
FROM g JOIN r ON r.channel IS NOT DISTINCT FROM g.channel AND r.start = g.start
LEFT JOIN d ON d.channel IS NOT DISTINCT FROM g.channel AND d.day = g.day
