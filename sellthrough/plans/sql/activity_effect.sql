WITH d AS (SELECT CAST(date AS DATE) AS day, channel, sum(sales_qty) AS sold FROM ({merge_facts}) GROUP BY ALL),
a AS (
  SELECT note_id, first_day, last_day, first_day - CAST(last_day - first_day + 1 AS INT) AS base_start
  FROM report_notes WHERE kind = 'activity' AND first_day <= last_day AND regexp_matches(note, '[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')),
s AS (
  SELECT a.note_id, d.channel, coalesce(sum(sold) FILTER (day >= first_day), 0) AS sales_qty,
         coalesce(sum(sold) FILTER (day < first_day), 0) AS previous_sales_qty, count(*) FILTER (day >= first_day) AS active_days,
         count(*) FILTER (day < first_day) AS previous_active_days
  FROM a JOIN d ON d.day BETWEEN a.base_start AND a.last_day
  WHERE a.last_day <= (SELECT max(day) FROM d) GROUP BY a.note_id, d.channel),
o AS (
  SELECT a.note_id, count(b.note_id) AS other_activities FROM a LEFT JOIN a b
    ON b.note_id <> a.note_id AND b.first_day <= a.last_day AND b.last_day >= a.base_start GROUP BY a.note_id)
SELECT note_id, channel, CAST(sales_qty AS DECIMAL(28,4)) AS sales_qty, CAST(previous_sales_qty AS DECIMAL(28,4)) AS previous_sales_qty,
       active_days, previous_active_days,
       CASE WHEN previous_sales_qty = 0 THEN 0.0::DOUBLE
            ELSE (sales_qty - previous_sales_qty)::DOUBLE / previous_sales_qty::DOUBLE END AS qty_change, other_activities
FROM s JOIN o USING (note_id)
