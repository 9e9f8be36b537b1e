-- export_raw_csv: reference result in DuckDB SQL over the input tables.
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
)
SELECT * FROM fraw
