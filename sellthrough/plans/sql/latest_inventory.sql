WITH ops AS (SELECT * FROM fact_rows WHERE data_type <> 'purchase'),
latest AS (SELECT channel, sku_id, max(date) AS date FROM ops GROUP BY channel, sku_id),
snap AS (SELECT ops.* FROM ops JOIN latest ON ops.channel = latest.channel AND ops.sku_id = latest.sku_id AND ops.date = latest.date)
SELECT * FROM snap
