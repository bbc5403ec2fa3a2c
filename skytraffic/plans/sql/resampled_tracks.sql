, kept AS (
  SELECT flight_id, reported_at AS t1, latitude, longitude, altitude FROM obs
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  QUALIFY row_number() OVER (PARTITION BY flight_id, reported_at ORDER BY poll_id) = 1
), spans AS (
  SELECT flight_id, epoch_us(min(t1)) AS lo, epoch_us(max(t1)) AS hi FROM kept GROUP BY flight_id
), ticks AS (
  SELECT flight_id, make_timestamp(k * 300000000) AS tick
  FROM (SELECT flight_id, unnest(range((lo + 299999999) // 300000000, hi // 300000000 + 1)) AS k FROM spans)
), around AS (
  SELECT t.flight_id, t.tick, a.t1 AS ta, a.latitude AS lat_a, a.longitude AS lon_a, a.altitude AS alt_a,
         b.t1 AS tb, b.latitude AS lat_b, b.altitude AS alt_b,
         CASE WHEN b.longitude - a.longitude > 180 THEN b.longitude - a.longitude - 360
              WHEN b.longitude - a.longitude <= -180 THEN b.longitude - a.longitude + 360
              ELSE b.longitude - a.longitude END AS turn
  FROM ticks t
  ASOF JOIN kept a ON t.flight_id = a.flight_id AND t.tick >= a.t1
  ASOF JOIN kept b ON t.flight_id = b.flight_id AND t.tick <= b.t1
), shares AS (
  SELECT *, CASE WHEN ta = tb THEN 0 ELSE (epoch_us(tick) - epoch_us(ta)) / (epoch_us(tb) - epoch_us(ta)) END AS share FROM around
), placed AS (
  SELECT *, lon_a + CASE WHEN ta = tb THEN 0 ELSE turn * share END AS lon FROM shares
)
SELECT flight_id, tick AS sampled_at, lat_a + (lat_b - lat_a) * share AS latitude,
       CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS longitude,
       alt_a + (alt_b - alt_a) * share AS altitude, (epoch_us(tb) - epoch_us(ta)) / 1e6 AS gap_seconds
FROM placed
