, seq AS (
  SELECT *, lag(on_ground) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id) AS prev
  FROM obs WHERE on_ground IS NOT NULL
), events AS (
  SELECT flight_id, poll_id, CASE WHEN on_ground = 0 THEN 'takeoff' ELSE 'landing' END AS event,
         latitude, longitude
  FROM seq WHERE prev IS NOT NULL AND prev <> on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL
), cands AS (
  SELECT iata, lat, lon FROM airports_t
  WHERE iata IS NOT NULL AND iata <> '' AND lat IS NOT NULL AND lon IS NOT NULL
), scored AS (
  SELECT e.flight_id, e.poll_id, e.event, c.iata,
         2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(c.lat - e.latitude) / 2), 2)
           + cos(radians(e.latitude)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - e.longitude) / 2), 2))))) AS d
  FROM events e CROSS JOIN cands c
)
SELECT flight_id, poll_id, event, arg_min(iata, (d, iata)) AS iata, min(d) AS distance_m
FROM scored GROUP BY flight_id, poll_id, event
