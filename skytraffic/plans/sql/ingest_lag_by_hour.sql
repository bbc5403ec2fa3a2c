, lagged AS (
  SELECT to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour_start,
         CAST(epoch(ingested_at) - epoch(reported_at) AS BIGINT) AS lag
  FROM flight_positions
)
SELECT hour_start, count(*) AS n_rows, count(*) FILTER (WHERE lag > 600) AS n_late,
       max(lag) AS max_lag_s, avg(lag) AS avg_lag_s
FROM lagged GROUP BY hour_start
