-- parse_timestamp_keys: reference result in DuckDB SQL over the input tables.
WITH k AS (SELECT DISTINCT timestamp_str FROM reading_history),
n AS (SELECT timestamp_str, CASE WHEN regexp_full_match(timestamp_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timestamp_str || ' 00:00:00' ELSE timestamp_str END AS nk FROM k)
SELECT timestamp_str,
       CASE WHEN regexp_full_match(nk, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(nk, '%Y-%m-%d %H:%M:%S') END AS reading_time,
       strftime(CASE WHEN regexp_full_match(nk, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(nk, '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d %H:%M:%S') AS normalized_key,
       CASE WHEN regexp_full_match(nk, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(nk, '%Y-%m-%d %H:%M:%S') END IS NOT NULL AS valid
FROM n
