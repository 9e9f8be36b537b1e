-- explode_forecast_elements: reference result in DuckDB SQL over the input tables.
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
e AS (
  SELECT seq, station_id, j, generate_series AS position
  FROM rc, generate_series(0, CAST(coalesce(json_array_length(j, '$.list'), 0) AS BIGINT) - 1)
  WHERE status_code = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.list') = 'ARRAY'
),
x AS (
  SELECT seq, CAST(position AS INTEGER) AS position, station_id,
         CAST(json_extract(j, '$.list[' || position || '].dt') AS BIGINT) AS dt,
         TRY_CAST(json_extract_string(j, '$.list[' || position || '].main.aqi') AS BIGINT) AS aqi_index,
         CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.co') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.co') AS DOUBLE) END AS co, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.no') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.no') AS DOUBLE) END AS no, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.no2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.no2') AS DOUBLE) END AS no2, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.o3') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.o3') AS DOUBLE) END AS o3, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.so2') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.so2') AS DOUBLE) END AS so2, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.pm2_5') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.pm2_5') AS DOUBLE) END AS pm2_5, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.pm10') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.pm10') AS DOUBLE) END AS pm10, CASE WHEN isnan(TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.nh3') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(j, '$.list[' || position || '].components.nh3') AS DOUBLE) END AS nh3
  FROM e
)
SELECT seq, position, station_id, make_timestamp(dt * 1000000) AS reading_time, aqi_index, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM x WHERE dt IS NOT NULL
