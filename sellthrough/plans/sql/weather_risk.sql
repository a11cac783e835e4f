WITH p AS (
  SELECT city, fetched_at, payload, try(json(payload)) AS j FROM weather_feeds),
v AS (SELECT * FROM p WHERE payload IS NOT NULL AND j IS NOT NULL AND json_type(j) = 'OBJECT'),
x AS (
  SELECT city, fetched_at,
    coalesce(list_max(CAST(j->'$.daily.temperature_2m_max' AS DOUBLE[])), CAST(j->>'$.current.temperature_2m' AS DOUBLE), 0.0) AS max_temperature,
    coalesce(list_max(CAST(j->'$.daily.wind_gusts_10m_max' AS DOUBLE[])), CAST(j->>'$.current.wind_gusts_10m' AS DOUBLE), 0.0) AS max_gust
  FROM v)
SELECT *, max_temperature >= 35 AS heat_risk, max_gust >= 62 AS wind_risk FROM x
