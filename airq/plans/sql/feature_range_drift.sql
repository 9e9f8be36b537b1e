-- feature_range_drift: reference result in DuckDB SQL over the input tables.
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
dd AS (
  SELECT station_id, min(timestamp_str) AS timestamp_str, aqi_index, co, no, no2, o3, so2, pm2_5, pm10, nh3
  FROM cur GROUP BY ALL
),
pol AS (SELECT * FROM (VALUES ('pm2_5', 0), ('pm10', 1), ('co', 2), ('no2', 3), ('so2', 4), ('o3', 5)) t(pollutant, ord)),
lng AS (
  SELECT u.*, p.ord
  FROM (SELECT station_id, timestamp_str, pm2_5, pm10, co, no2, so2, o3 FROM dd) s
       UNPIVOT INCLUDE NULLS (conc FOR pollutant IN (pm2_5, pm10, co, no2, so2, o3)) u
  JOIN pol p USING (pollutant)
),
dsi AS (
  SELECT l.*, b.band_id,
         (b.aqi_high - b.aqi_low) / (b.high - b.low) * (l.conc - b.low) + b.aqi_low AS sub
  FROM lng l LEFT JOIN aqi_bands b
    ON b.scheme_id = 1 AND b.pollutant = l.pollutant AND l.conc BETWEEN b.low AND b.high
),
daqi AS (
  SELECT d.*, strptime(d.timestamp_str, '%Y-%m-%d %H:%M:%S') AS reading_time, a.calculated_aqi
  FROM dd d JOIN (SELECT station_id, timestamp_str, round_even(max(sub) * 100, 0) / 100 AS calculated_aqi
                  FROM dsi GROUP BY station_id, timestamp_str) a USING (station_id, timestamp_str)
),
chg AS (
  SELECT *, coalesce(round_even((calculated_aqi - lag(calculated_aqi) OVER (PARTITION BY station_id ORDER BY reading_time)) * 100, 0) / 100, 0.0) AS aqi_change_rate
  FROM daqi
),
u AS (SELECT date_trunc('month', reading_time)::DATE AS month, co, no2, o3,
             CASE WHEN no > -1 THEN ln(1 + no) END AS no_log, CASE WHEN so2 > -1 THEN ln(1 + so2) END AS so2_log,
             CASE WHEN nh3 > -1 THEN ln(1 + nh3) END AS nh3_log, calculated_aqi, aqi_change_rate FROM chg),
m AS (SELECT month, count(*) AS rows, min(co) AS co_min, max(co) AS co_max, min(no2) AS no2_min, max(no2) AS no2_max, min(o3) AS o3_min, max(o3) AS o3_max, min(no_log) AS no_log_min, max(no_log) AS no_log_max, min(so2_log) AS so2_log_min, max(so2_log) AS so2_log_max, min(nh3_log) AS nh3_log_min, max(nh3_log) AS nh3_log_max, min(calculated_aqi) AS calculated_aqi_min, max(calculated_aqi) AS calculated_aqi_max, min(aqi_change_rate) AS aqi_change_rate_min, max(aqi_change_rate) AS aqi_change_rate_max FROM u GROUP BY month)
SELECT month, 'co' AS feature, CAST(co_min AS DOUBLE) AS min_value, CAST(co_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'no2' AS feature, CAST(no2_min AS DOUBLE) AS min_value, CAST(no2_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'o3' AS feature, CAST(o3_min AS DOUBLE) AS min_value, CAST(o3_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'no_log' AS feature, CAST(no_log_min AS DOUBLE) AS min_value, CAST(no_log_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'so2_log' AS feature, CAST(so2_log_min AS DOUBLE) AS min_value, CAST(so2_log_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'nh3_log' AS feature, CAST(nh3_log_min AS DOUBLE) AS min_value, CAST(nh3_log_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'calculated_aqi' AS feature, CAST(calculated_aqi_min AS DOUBLE) AS min_value, CAST(calculated_aqi_max AS DOUBLE) AS max_value, rows FROM m
UNION ALL
SELECT month, 'aqi_change_rate' AS feature, CAST(aqi_change_rate_min AS DOUBLE) AS min_value, CAST(aqi_change_rate_max AS DOUBLE) AS max_value, rows FROM m
