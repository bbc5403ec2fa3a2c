, kept AS (
  SELECT flight_id, poll_id, reported_at, latitude, longitude,
         lag(poll_id) OVER w AS from_poll_id, lag(reported_at) OVER w AS prev_at,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM obs WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY flight_id ORDER BY reported_at, poll_id)
), pairs AS (
  SELECT flight_id, from_poll_id, poll_id AS to_poll_id,
         2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS distance_m,
         CAST(epoch(reported_at) - epoch(prev_at) AS BIGINT) AS seconds
  FROM kept WHERE prev_at IS NOT NULL
)
SELECT flight_id, from_poll_id, to_poll_id, distance_m, seconds,
       distance_m / seconds * 3600 / 1852 AS implied_knots
FROM pairs WHERE seconds > 0 AND distance_m / seconds * 3600 / 1852 > 1000
