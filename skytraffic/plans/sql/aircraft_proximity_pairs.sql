, air AS (
  SELECT flight_id, reported_at AS t, latitude AS lat, longitude AS lon, altitude AS alt FROM obs
  WHERE on_ground = 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
), pairs AS (
  SELECT a.flight_id AS fa, b.flight_id AS fb, a.t AS ta, b.t AS tb,
         2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS m
  FROM air a JOIN air b ON b.t BETWEEN a.t - INTERVAL 30 SECOND AND a.t + INTERVAL 30 SECOND
    AND a.flight_id < b.flight_id AND abs(a.alt - b.alt) < 1000
)
SELECT fa, fb, min(least(ta, tb)), max(greatest(ta, tb)), min(m) FROM pairs WHERE m <= 9260 GROUP BY fa, fb
