-- nowcast_pm25: reference result in DuckDB SQL over the input tables.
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
hourly AS (
  SELECT station_id, date_trunc('hour', reading_time) AS hour, count(*) AS readings, avg(pm2_5) AS hour_mean,
         CAST(epoch(date_trunc('hour', reading_time)) / 3600 AS BIGINT) AS h
  FROM curt GROUP BY 1, 2
),
win AS (
  SELECT a.station_id, a.hour, a.readings, a.hour_mean, a.h,
         count(b.hour_mean) AS hours_present,
         count(CASE WHEN b.h >= a.h - 2 THEN b.hour_mean END) AS recent_present,
         CASE WHEN max(b.hour_mean) > 0 THEN greatest(min(b.hour_mean) / max(b.hour_mean), 0.5)
              WHEN max(b.hour_mean) IS NOT NULL THEN 1.0 END AS wf
  FROM hourly a
  LEFT JOIN hourly b ON a.station_id = b.station_id AND b.h BETWEEN a.h - 11 AND a.h AND b.hour_mean IS NOT NULL
  GROUP BY a.station_id, a.hour, a.readings, a.hour_mean, a.h
),
nc AS (
  SELECT a.station_id, a.hour, a.readings, a.hour_mean, a.hours_present,
         CASE WHEN a.recent_present >= 2 THEN a.wf END AS weight_factor,
         CASE WHEN a.recent_present >= 2 THEN sum(pow(a.wf, a.h - b.h) * b.hour_mean) / sum(pow(a.wf, a.h - b.h)) END AS nowcast
  FROM win a
  LEFT JOIN hourly b ON a.station_id = b.station_id AND b.h BETWEEN a.h - 11 AND a.h AND b.hour_mean IS NOT NULL
  GROUP BY a.station_id, a.hour, a.readings, a.hour_mean, a.hours_present, a.recent_present, a.wf
),
t AS (SELECT *, floor(nowcast * 10 + 1e-9) / 10 AS tr FROM nc)
SELECT t.station_id, t.hour, t.readings, t.hour_mean, t.hours_present, t.weight_factor, t.nowcast,
       round_even(((b.aqi_high - b.aqi_low) / (b.high - b.low) * (t.tr - b.low) + b.aqi_low) * 100, 0) / 100 AS nowcast_aqi
FROM t LEFT JOIN aqi_bands b ON b.scheme_id = 1 AND b.pollutant = 'pm2_5' AND t.tr BETWEEN b.low AND b.high
