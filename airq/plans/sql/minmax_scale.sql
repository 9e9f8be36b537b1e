-- minmax_scale: reference result in DuckDB SQL over the input tables.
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
),
rg AS (SELECT *, min(co) OVER () AS co_lo, max(co) OVER () AS co_hi, min(no) OVER () AS no_lo, max(no) OVER () AS no_hi, min(no2) OVER () AS no2_lo, max(no2) OVER () AS no2_hi, min(o3) OVER () AS o3_lo, max(o3) OVER () AS o3_hi, min(so2) OVER () AS so2_lo, max(so2) OVER () AS so2_hi, min(pm2_5) OVER () AS pm2_5_lo, max(pm2_5) OVER () AS pm2_5_hi, min(pm10) OVER () AS pm10_lo, max(pm10) OVER () AS pm10_hi, min(nh3) OVER () AS nh3_lo, max(nh3) OVER () AS nh3_hi FROM cur)
SELECT station_id, timestamp_str, CASE WHEN co_hi = co_lo THEN (co - co_lo) / 1.0 ELSE (co - co_lo) / (co_hi - co_lo) END AS co_scaled, CASE WHEN no_hi = no_lo THEN (no - no_lo) / 1.0 ELSE (no - no_lo) / (no_hi - no_lo) END AS no_scaled, CASE WHEN no2_hi = no2_lo THEN (no2 - no2_lo) / 1.0 ELSE (no2 - no2_lo) / (no2_hi - no2_lo) END AS no2_scaled, CASE WHEN o3_hi = o3_lo THEN (o3 - o3_lo) / 1.0 ELSE (o3 - o3_lo) / (o3_hi - o3_lo) END AS o3_scaled, CASE WHEN so2_hi = so2_lo THEN (so2 - so2_lo) / 1.0 ELSE (so2 - so2_lo) / (so2_hi - so2_lo) END AS so2_scaled, CASE WHEN pm2_5_hi = pm2_5_lo THEN (pm2_5 - pm2_5_lo) / 1.0 ELSE (pm2_5 - pm2_5_lo) / (pm2_5_hi - pm2_5_lo) END AS pm2_5_scaled, CASE WHEN pm10_hi = pm10_lo THEN (pm10 - pm10_lo) / 1.0 ELSE (pm10 - pm10_lo) / (pm10_hi - pm10_lo) END AS pm10_scaled, CASE WHEN nh3_hi = nh3_lo THEN (nh3 - nh3_lo) / 1.0 ELSE (nh3 - nh3_lo) / (nh3_hi - nh3_lo) END AS nh3_scaled FROM rg
