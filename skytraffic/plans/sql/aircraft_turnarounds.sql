, seq AS (
  SELECT *, lag(on_ground) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id) AS prev
  FROM obs WHERE on_ground IS NOT NULL
), events AS (
  SELECT *, on_ground = 0 AS takeoff FROM seq
  WHERE prev IS NOT NULL AND prev <> on_ground AND icao_24bit IS NOT NULL AND icao_24bit NOT IN ('', 'N/A')
), pairs AS (
  SELECT icao_24bit, flight_id, poll_id, takeoff, reported_at, latitude, longitude,
         lead(flight_id) OVER w AS next_flight, lead(takeoff) OVER w AS next_takeoff, lead(reported_at) OVER w AS next_at,
         lead(latitude) OVER w AS next_lat, lead(longitude) OVER w AS next_lon
  FROM events WINDOW w AS (PARTITION BY icao_24bit ORDER BY reported_at, flight_id, poll_id)
)
SELECT icao_24bit, flight_id, poll_id, next_flight, reported_at, next_at,
       (epoch_us(next_at) - epoch_us(reported_at)) / 60e6,
       2 * 6371008.8 * asin(sqrt(pow(sin(radians(next_lat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(next_lat)) * pow(sin(radians(next_lon - longitude) / 2), 2)))
FROM pairs WHERE NOT takeoff AND next_takeoff
