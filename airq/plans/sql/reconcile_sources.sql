-- reconcile_sources: reference result in DuckDB SQL over the input tables.
WITH r AS (
  SELECT seq, station_id, requested_at, status_code, body,
         CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM api_responses
),
rc AS (
  SELECT *,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
         WHEN body IS NULL THEN 'null_body'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract(j, '$.list') IS NULL OR json_type(j, '$.list') = 'NULL' THEN 'no_list'
         WHEN json_array_length(j, '$.list') = 0 THEN 'empty_list'
         WHEN json_extract(j, '$.list[0].dt') IS NULL OR json_type(j, '$.list[0].dt') = 'NULL' THEN 'no_dt'
    END AS reason
  FROM r
),
rd AS (
  SELECT seq, station_id, requested_at,
         CAST(json_extract(j, '$.list[0].dt') AS BIGINT) AS dt,
         TRY_CAST(json_extract_string(j, '$.list[0].main.aqi') AS BIGINT) AS aqi_index,
         CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.co') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.co') AS DOUBLE) END AS co, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.no') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.no') AS DOUBLE) END AS no, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.no2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.no2') AS DOUBLE) END AS no2, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.o3') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.o3') AS DOUBLE) END AS o3, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.so2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.so2') AS DOUBLE) END AS so2, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.pm2_5') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.pm2_5') AS DOUBLE) END AS pm2_5, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.pm10') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.pm10') AS DOUBLE) END AS pm10, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[0].components.nh3') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[0].components.nh3') AS DOUBLE) END AS nh3
  FROM rc WHERE reason IS NULL
),
rdt AS (
  SELECT *, make_timestamp(dt * 1000000) AS reading_time,
         strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp_str
  FROM rd
),
fraw AS (
  SELECT station_id, timestamp_str, aqi_index, co, no, no2, o3, so2, pm2_5, pm10, nh3
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, timestamp_str ORDER BY seq DESC) AS rn FROM rdt) x
  WHERE rn = 1
),
h AS (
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
SELECT coalesce(f.station_id, c.station_id) AS station_id, coalesce(f.timestamp_str, c.timestamp_str) AS timestamp_str,
       f.station_id IS NOT NULL AS in_feed, c.station_id IS NOT NULL AS in_history,
       CASE WHEN f.station_id IS NOT NULL AND c.station_id IS NOT NULL THEN
         (f.aqi_index IS NOT DISTINCT FROM c.aqi_index) AND (f.co IS NOT DISTINCT FROM c.co) AND (f.no IS NOT DISTINCT FROM c.no) AND (f.no2 IS NOT DISTINCT FROM c.no2) AND (f.o3 IS NOT DISTINCT FROM c.o3) AND (f.so2 IS NOT DISTINCT FROM c.so2) AND (f.pm2_5 IS NOT DISTINCT FROM c.pm2_5) AND (f.pm10 IS NOT DISTINCT FROM c.pm10) AND (f.nh3 IS NOT DISTINCT FROM c.nh3) END AS values_equal
FROM fraw f FULL OUTER JOIN cur c ON f.station_id = c.station_id AND f.timestamp_str = c.timestamp_str
