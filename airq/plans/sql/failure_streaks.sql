-- failure_streaks: reference result in DuckDB SQL over the input tables.
WITH o AS (
  SELECT *, sum(CASE WHEN status_code = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM api_responses
)
SELECT min(seq) AS first_seq, station_id, max(seq) AS last_seq, count(*) AS responses,
       min(requested_at) AS started_at, max(requested_at) AS ended_at, list_sort(list_distinct(list(status_code))) AS statuses
FROM o WHERE status_code <> 200 GROUP BY station_id, grp
