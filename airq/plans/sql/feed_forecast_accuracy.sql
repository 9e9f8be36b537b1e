-- feed_forecast_accuracy: reference result in DuckDB SQL over the input tables.
WITH elements AS (
  SELECT r.seq, r.station_id, r.requested_at, e.position, CAST(json_extract_string(e.element, '$.dt') AS BIGINT) AS dt, e.element
  FROM (SELECT *, CASE WHEN json_valid(replace(body, 'NaN', 'null')) THEN CAST(replace(body, 'NaN', 'null') AS JSON) END AS j
        FROM api_responses WHERE status_code = 200) r,
       LATERAL (SELECT unnest(range(coalesce(CAST(json_array_length(r.j, '$.list') AS BIGINT), 0))) AS position) p,
       LATERAL (SELECT p.position AS position, json_extract(r.j, '$.list[' || p.position || ']') AS element) e
),
typed AS (
  SELECT seq, station_id, requested_at, position, dt, TIMESTAMP '1970-01-01' + to_seconds(dt) AS reading_time, pollutant,
         TRY_CAST(json_extract_string(element, '$.components.' || pollutant) AS DOUBLE) AS conc
  FROM elements, (VALUES ('pm2_5'), ('pm10'), ('co'), ('no2'), ('so2'), ('o3')) p(pollutant)
  WHERE dt IS NOT NULL
),
scored AS (
  SELECT seq, station_id, requested_at, position, dt, reading_time,
         round_even(max((b.aqi_high - b.aqi_low) / (b.high - b.low) * (conc - b.low) + b.aqi_low) * 100, 0) / 100 AS aqi
  FROM typed t LEFT JOIN aqi_bands b ON b.scheme_id = 1 AND b.pollutant = t.pollutant AND conc BETWEEN b.low AND b.high
  GROUP BY ALL
),
measured AS (
  SELECT station_id, dt, aqi FROM scored WHERE position = 0
  QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY seq DESC) = 1
),
ahead AS (
  SELECT CAST(ceil(epoch(f.reading_time - f.requested_at) / 3600) AS INT) AS lead_hours, f.aqi AS told, m.aqi AS measured, n.aqi AS first
  FROM scored f LEFT JOIN measured m USING (station_id, dt)
  LEFT JOIN (SELECT seq, aqi FROM scored WHERE position = 0) n ON n.seq = f.seq
  WHERE f.position > 0 AND f.reading_time > f.requested_at
)
SELECT lead_hours, count(*) AS forecasts, count(told - measured + 0 * first) AS compared,
       avg(told - measured + 0 * first) AS bias, avg(abs(told - measured + 0 * first)) AS mae, avg(abs(first - measured + 0 * told)) AS naive_mae
FROM ahead GROUP BY lead_hours
