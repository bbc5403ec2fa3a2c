, kept AS (
  SELECT flight_id, latitude, longitude,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM obs
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
  WINDOW w AS (PARTITION BY flight_id ORDER BY reported_at, poll_id)
)
SELECT flight_id, count(*) AS n_points, coalesce(sum(
         2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
           pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))))), 0) AS distance_m
FROM kept GROUP BY flight_id
