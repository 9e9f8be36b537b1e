-- aqi_by_station_scheme: reference result in DuckDB SQL over the input tables.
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
sch AS (
  SELECT c.*, CAST(CASE WHEN s.scheme_id IN (SELECT DISTINCT scheme_id FROM aqi_bands) THEN s.scheme_id ELSE 1 END AS INTEGER) AS scheme_id
  FROM cur c LEFT JOIN stations s USING (station_id)
),
pol AS (SELECT * FROM (VALUES ('pm2_5', 0), ('pm10', 1), ('co', 2), ('no2', 3), ('so2', 4), ('o3', 5)) t(pollutant, ord)),
lng AS (
  SELECT * FROM (SELECT station_id, timestamp_str, scheme_id, pm2_5, pm10, co, no2, so2, o3 FROM sch) s
                UNPIVOT INCLUDE NULLS (conc FOR pollutant IN (pm2_5, pm10, co, no2, so2, o3))
),
si AS (
  SELECT l.*, (b.aqi_high - b.aqi_low) / (b.high - b.low) * (l.conc - b.low) + b.aqi_low AS sub
  FROM lng l LEFT JOIN aqi_bands b
    ON b.scheme_id = l.scheme_id AND b.pollutant = l.pollutant AND l.conc BETWEEN b.low AND b.high
)
SELECT station_id, timestamp_str, scheme_id, round_even(max(sub) * 100, 0) / 100 AS calculated_aqi
FROM si GROUP BY station_id, timestamp_str, scheme_id
