-- missing_value_report: reference result in DuckDB SQL over the input tables.
WITH s AS (SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE aqi_index IS NULL) AS aqi_index_nulls, 0 AS aqi_index_nans, count(*) FILTER (WHERE co IS NULL) AS co_nulls, count(*) FILTER (WHERE isnan(co)) AS co_nans, count(*) FILTER (WHERE no IS NULL) AS no_nulls, count(*) FILTER (WHERE isnan(no)) AS no_nans, count(*) FILTER (WHERE no2 IS NULL) AS no2_nulls, count(*) FILTER (WHERE isnan(no2)) AS no2_nans, count(*) FILTER (WHERE o3 IS NULL) AS o3_nulls, count(*) FILTER (WHERE isnan(o3)) AS o3_nans, count(*) FILTER (WHERE so2 IS NULL) AS so2_nulls, count(*) FILTER (WHERE isnan(so2)) AS so2_nans, count(*) FILTER (WHERE pm2_5 IS NULL) AS pm2_5_nulls, count(*) FILTER (WHERE isnan(pm2_5)) AS pm2_5_nans, count(*) FILTER (WHERE pm10 IS NULL) AS pm10_nulls, count(*) FILTER (WHERE isnan(pm10)) AS pm10_nans, count(*) FILTER (WHERE nh3 IS NULL) AS nh3_nulls, count(*) FILTER (WHERE isnan(nh3)) AS nh3_nans FROM reading_history GROUP BY station_id)
SELECT station_id, 'aqi_index' AS column_name, rows, aqi_index_nulls AS nulls, aqi_index_nans AS nans FROM s
UNION ALL
SELECT station_id, 'co' AS column_name, rows, co_nulls AS nulls, co_nans AS nans FROM s
UNION ALL
SELECT station_id, 'no' AS column_name, rows, no_nulls AS nulls, no_nans AS nans FROM s
UNION ALL
SELECT station_id, 'no2' AS column_name, rows, no2_nulls AS nulls, no2_nans AS nans FROM s
UNION ALL
SELECT station_id, 'o3' AS column_name, rows, o3_nulls AS nulls, o3_nans AS nans FROM s
UNION ALL
SELECT station_id, 'so2' AS column_name, rows, so2_nulls AS nulls, so2_nans AS nans FROM s
UNION ALL
SELECT station_id, 'pm2_5' AS column_name, rows, pm2_5_nulls AS nulls, pm2_5_nans AS nans FROM s
UNION ALL
SELECT station_id, 'pm10' AS column_name, rows, pm10_nulls AS nulls, pm10_nans AS nans FROM s
UNION ALL
SELECT station_id, 'nh3' AS column_name, rows, nh3_nulls AS nulls, nh3_nans AS nans FROM s
