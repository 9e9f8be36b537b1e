-- build_features: reference result in DuckDB SQL over the input tables.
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
base AS (
  SELECT row_number() OVER (ORDER BY reading_time, station_id) AS id, station_id, timestamp_str, calculated_aqi,
         co, CASE WHEN no > -1 THEN ln(1 + no) END AS no_log, no2, o3,
         CASE WHEN so2 > -1 THEN ln(1 + so2) END AS so2_log, CASE WHEN nh3 > -1 THEN ln(1 + nh3) END AS nh3_log,
         CAST(hour(reading_time) AS DOUBLE) AS hour, CAST(day(reading_time) AS DOUBLE) AS day, CAST(month(reading_time) AS DOUBLE) AS month,
         aqi_change_rate
  FROM chg
),
rg AS (SELECT *, min(co) OVER () AS co_lo, max(co) OVER () AS co_hi, min(no_log) OVER () AS no_log_lo, max(no_log) OVER () AS no_log_hi, min(no2) OVER () AS no2_lo, max(no2) OVER () AS no2_hi, min(o3) OVER () AS o3_lo, max(o3) OVER () AS o3_hi, min(so2_log) OVER () AS so2_log_lo, max(so2_log) OVER () AS so2_log_hi, min(nh3_log) OVER () AS nh3_log_lo, max(nh3_log) OVER () AS nh3_log_hi, min(hour) OVER () AS hour_lo, max(hour) OVER () AS hour_hi, min(day) OVER () AS day_lo, max(day) OVER () AS day_hi, min(month) OVER () AS month_lo, max(month) OVER () AS month_hi, min(aqi_change_rate) OVER () AS aqi_change_rate_lo, max(aqi_change_rate) OVER () AS aqi_change_rate_hi FROM base),
sc AS (
  SELECT id, station_id, calculated_aqi,
         (co - co_lo) / CASE WHEN co_hi = co_lo THEN 1.0 ELSE co_hi - co_lo END AS co_scaled, (no_log - no_log_lo) / CASE WHEN no_log_hi = no_log_lo THEN 1.0 ELSE no_log_hi - no_log_lo END AS no_log_scaled, (no2 - no2_lo) / CASE WHEN no2_hi = no2_lo THEN 1.0 ELSE no2_hi - no2_lo END AS no2_scaled, (o3 - o3_lo) / CASE WHEN o3_hi = o3_lo THEN 1.0 ELSE o3_hi - o3_lo END AS o3_scaled, (so2_log - so2_log_lo) / CASE WHEN so2_log_hi = so2_log_lo THEN 1.0 ELSE so2_log_hi - so2_log_lo END AS so2_log_scaled, (nh3_log - nh3_log_lo) / CASE WHEN nh3_log_hi = nh3_log_lo THEN 1.0 ELSE nh3_log_hi - nh3_log_lo END AS nh3_log_scaled, (hour - hour_lo) / CASE WHEN hour_hi = hour_lo THEN 1.0 ELSE hour_hi - hour_lo END AS hour_scaled, (day - day_lo) / CASE WHEN day_hi = day_lo THEN 1.0 ELSE day_hi - day_lo END AS day_scaled, (month - month_lo) / CASE WHEN month_hi = month_lo THEN 1.0 ELSE month_hi - month_lo END AS month_scaled, (aqi_change_rate - aqi_change_rate_lo) / CASE WHEN aqi_change_rate_hi = aqi_change_rate_lo THEN 1.0 ELSE aqi_change_rate_hi - aqi_change_rate_lo END AS aqi_change_rate_scaled
  FROM rg
),
cp AS (SELECT *, quantile_cont(no_log_scaled, 0.01) OVER () AS no_log_scaled_q1, quantile_cont(no_log_scaled, 0.99) OVER () AS no_log_scaled_q99, quantile_cont(so2_log_scaled, 0.01) OVER () AS so2_log_scaled_q1, quantile_cont(so2_log_scaled, 0.99) OVER () AS so2_log_scaled_q99, quantile_cont(aqi_change_rate_scaled, 0.01) OVER () AS aqi_change_rate_scaled_q1, quantile_cont(aqi_change_rate_scaled, 0.99) OVER () AS aqi_change_rate_scaled_q99 FROM sc),
ft AS (
  SELECT id, station_id, calculated_aqi, co_scaled,
         CASE WHEN no_log_scaled < no_log_scaled_q1 THEN no_log_scaled_q1 WHEN no_log_scaled > no_log_scaled_q99 THEN no_log_scaled_q99 ELSE no_log_scaled END AS no_log_scaled,
         no2_scaled, o3_scaled,
         CASE WHEN so2_log_scaled < so2_log_scaled_q1 THEN so2_log_scaled_q1 WHEN so2_log_scaled > so2_log_scaled_q99 THEN so2_log_scaled_q99 ELSE so2_log_scaled END AS so2_log_scaled,
         nh3_log_scaled, hour_scaled, day_scaled, month_scaled,
         CASE WHEN aqi_change_rate_scaled < aqi_change_rate_scaled_q1 THEN aqi_change_rate_scaled_q1 WHEN aqi_change_rate_scaled > aqi_change_rate_scaled_q99 THEN aqi_change_rate_scaled_q99 ELSE aqi_change_rate_scaled END AS aqi_change_rate_scaled
  FROM cp
)
SELECT id, calculated_aqi, co_scaled, no_log_scaled, no2_scaled, o3_scaled, so2_log_scaled, nh3_log_scaled, hour_scaled, day_scaled, month_scaled, aqi_change_rate_scaled FROM ft
