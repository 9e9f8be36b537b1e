-- keep_successful: reference result in DuckDB SQL over the input tables.
SELECT seq, station_id, requested_at, body FROM api_responses WHERE status_code = 200
