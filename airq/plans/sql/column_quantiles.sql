-- column_quantiles: reference result in DuckDB SQL over the input tables.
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
SELECT 'co' AS column_name, quantile_cont(co, 0.01) AS q01, quantile_cont(co, 0.5) AS q50, quantile_cont(co, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'no' AS column_name, quantile_cont(no, 0.01) AS q01, quantile_cont(no, 0.5) AS q50, quantile_cont(no, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'no2' AS column_name, quantile_cont(no2, 0.01) AS q01, quantile_cont(no2, 0.5) AS q50, quantile_cont(no2, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'o3' AS column_name, quantile_cont(o3, 0.01) AS q01, quantile_cont(o3, 0.5) AS q50, quantile_cont(o3, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'so2' AS column_name, quantile_cont(so2, 0.01) AS q01, quantile_cont(so2, 0.5) AS q50, quantile_cont(so2, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'pm2_5' AS column_name, quantile_cont(pm2_5, 0.01) AS q01, quantile_cont(pm2_5, 0.5) AS q50, quantile_cont(pm2_5, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'pm10' AS column_name, quantile_cont(pm10, 0.01) AS q01, quantile_cont(pm10, 0.5) AS q50, quantile_cont(pm10, 0.99) AS q99 FROM cur
UNION ALL
SELECT 'nh3' AS column_name, quantile_cont(nh3, 0.01) AS q01, quantile_cont(nh3, 0.5) AS q50, quantile_cont(nh3, 0.99) AS q99 FROM cur
