-- station_pollutant_trend: reference result in DuckDB SQL over the input tables.
WITH h AS (
  SELECT station_id, CASE WHEN regexp_full_match(timestamp_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timestamp_str || ' 00:00:00' ELSE timestamp_str END AS timestamp_str, aqi_index,
         CASE WHEN isnan(co) THEN NULL ELSE co END AS co, CASE WHEN isnan(no) THEN NULL ELSE no END AS no, CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2, CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3, CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(nh3) THEN NULL ELSE nh3 END AS nh3,
         loaded_at
  FROM reading_history
),
cur AS (
  SELECT station_id, timestamp_str, aqi_index, co, no, no2, o3, so2, pm2_5, pm10, nh3, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY station_id, timestamp_str
          ORDER BY loaded_at DESC, aqi_index DESC NULLS LAST, co DESC NULLS LAST, no DESC NULLS LAST, no2 DESC NULLS LAST, o3 DESC NULLS LAST, so2 DESC NULLS LAST, pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST, nh3 DESC NULLS LAST) AS rn
        FROM h) m
  WHERE rn = 1
),
curt AS (
  SELECT *, strptime(timestamp_str, '%Y-%m-%d %H:%M:%S') AS reading_time FROM cur
)
,
monthly AS (
  SELECT station_id, year(reading_time) * 12 + month(reading_time) - 1 AS m,
         avg(co) AS co, avg(no) AS no, avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
  FROM curt GROUP BY 1, 2
),
long AS (
  UNPIVOT monthly ON co, no, no2, o3, so2, pm2_5, pm10, nh3 INTO NAME pollutant VALUE mean
)
SELECT station_id, pollutant, count(*) AS months,
       printf('%04d-%02d', CAST(floor(min(m) / 12) AS INTEGER), CAST(min(m) % 12 + 1 AS INTEGER)) AS first_month,
       printf('%04d-%02d', CAST(floor(max(m) / 12) AS INTEGER), CAST(max(m) % 12 + 1 AS INTEGER)) AS last_month,
       regr_slope(mean, m) AS slope_per_month, regr_slope(mean, m) * 12 AS slope_per_year, regr_r2(mean, m) AS r2
FROM long WHERE mean IS NOT NULL GROUP BY station_id, pollutant
