-- clean_stations: reference result in DuckDB SQL over the input tables.
SELECT station_id, station_code, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
       CAST(CASE WHEN scheme_id IN (SELECT DISTINCT scheme_id FROM aqi_bands) THEN scheme_id ELSE 1 END AS INTEGER) AS scheme_id,
       NOT coalesce(scheme_id IN (SELECT DISTINCT scheme_id FROM aqi_bands), false) AS scheme_defaulted,
       CASE WHEN decommissioned_at IS NOT NULL THEN CAST(floor((epoch(decommissioned_at) - epoch(commissioned_at)) / 86400) AS BIGINT) END AS in_service_days
FROM stations
