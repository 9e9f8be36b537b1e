-- station_neighbour_deviation: reference result in DuckDB SQL over the input tables.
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
pol AS (SELECT * FROM (VALUES ('pm2_5', 0), ('pm10', 1), ('co', 2), ('no2', 3), ('so2', 4), ('o3', 5)) t(pollutant, ord)),
lng AS (
  SELECT u.*, p.ord
  FROM (SELECT station_id, timestamp_str, pm2_5, pm10, co, no2, so2, o3 FROM cur) s
       UNPIVOT INCLUDE NULLS (conc FOR pollutant IN (pm2_5, pm10, co, no2, so2, o3)) u
  JOIN pol p USING (pollutant)
),
si AS (
  SELECT l.*, b.band_id,
         (b.aqi_high - b.aqi_low) / (b.high - b.low) * (l.conc - b.low) + b.aqi_low AS sub
  FROM lng l LEFT JOIN aqi_bands b
    ON b.scheme_id = 1 AND b.pollutant = l.pollutant AND l.conc BETWEEN b.low AND b.high
),
aqi AS (
  SELECT station_id, timestamp_str, round_even(max(sub) * 100, 0) / 100 AS calculated_aqi
  FROM si GROUP BY station_id, timestamp_str
),
cura AS (
  SELECT t.*, a.calculated_aqi FROM curt t JOIN aqi a USING (station_id, timestamp_str)
),daily AS (
  SELECT station_id, CAST(reading_time AS DATE) AS day, avg(calculated_aqi) AS aqi
  FROM cura WHERE calculated_aqi IS NOT NULL GROUP BY ALL
),
near AS (
  SELECT a.station_id, b.station_id AS neighbour
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
  QUALIFY row_number() OVER (
    PARTITION BY a.station_id
    ORDER BY asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                       + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)), b.station_id) <= 5
),
around AS (
  SELECT n.station_id, d.day, avg(d.aqi) AS around FROM near n JOIN daily d ON d.station_id = n.neighbour GROUP BY ALL
)
SELECT s.station_id, count(around) AS days_compared, avg(aqi - around) AS mean_deviation, avg(abs(aqi - around)) AS mean_abs_deviation
FROM stations s LEFT JOIN (SELECT * FROM daily JOIN around USING (station_id, day)) c USING (station_id)
GROUP BY s.station_id
