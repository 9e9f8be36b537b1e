-- quarantine_bad_responses: reference result in DuckDB SQL over the input tables.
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
)
SELECT seq, station_id, status_code, reason FROM rc WHERE reason IS NOT NULL
