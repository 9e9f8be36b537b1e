-- correction_audit: reference result in DuckDB SQL over the input tables.
WITH h AS (
  SELECT station_id, CASE WHEN regexp_full_match(timestamp_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timestamp_str || ' 00:00:00' ELSE timestamp_str END AS timestamp_str, aqi_index,
         CASE WHEN isnan(co) THEN NULL ELSE co END AS co, CASE WHEN isnan(no) THEN NULL ELSE no END AS no, CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2, CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3, CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5, CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(nh3) THEN NULL ELSE nh3 END AS nh3,
         loaded_at
  FROM reading_history
),
k AS (
  SELECT station_id, timestamp_str, count(*) AS loads,
         count(DISTINCT (aqi_index, co, no, no2, o3, so2, pm2_5, pm10, nh3)) AS versions,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM h GROUP BY station_id, timestamp_str HAVING count(*) > 1
),
t AS (
  SELECT h.station_id, h.timestamp_str, count(DISTINCT (h.aqi_index, h.co, h.no, h.no2, h.o3, h.so2, h.pm2_5, h.pm10, h.nh3)) AS top_versions
  FROM h JOIN k ON h.station_id = k.station_id AND h.timestamp_str = k.timestamp_str AND h.loaded_at = k.last_loaded_at
  GROUP BY h.station_id, h.timestamp_str
)
SELECT k.station_id, k.timestamp_str, loads, versions, first_loaded_at, last_loaded_at,
       versions > 1 AS changed, top_versions > 1 AS tied_latest
FROM k JOIN t USING (station_id, timestamp_str)
