WITH per AS (
  SELECT channel, coalesce(sum(abs(sales_amount)), 0) > 0 AS covered FROM fact_rows GROUP BY channel)
SELECT count(*) AS channel_count, count(*) FILTER (WHERE covered) AS covered_count,
       coalesce(list_sort(list(channel) FILTER (WHERE NOT covered)), []) AS missing_channels,
       CASE WHEN count(*) FILTER (WHERE covered) = count(*) AND count(*) FILTER (WHERE covered) > 0 THEN 'complete'
            WHEN count(*) FILTER (WHERE covered) = 0 THEN 'none' ELSE 'partial' END AS status
FROM per
