, seq AS (
  SELECT *, lag(on_ground) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id) AS prev
  FROM obs WHERE on_ground IS NOT NULL
), moves AS (
  SELECT to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour_start,
         CASE WHEN on_ground = 0 THEN origin_airport_iata ELSE destination_airport_iata END AS iata,
         on_ground = 0 AS departure
  FROM seq WHERE prev IS NOT NULL AND prev <> on_ground
)
SELECT iata, hour_start, count(*) FILTER (WHERE departure) AS departures,
       count(*) FILTER (WHERE NOT departure) AS arrivals
FROM moves WHERE iata IS NOT NULL AND iata <> 'N/A'
GROUP BY iata, hour_start
