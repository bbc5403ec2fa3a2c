, pts AS (
  SELECT flight_id, generate_subscripts(trail, 1) - 1 AS point_index, unnest(trail) AS p FROM latest_d
)
SELECT flight_id, CAST(point_index AS INTEGER) AS point_index, p.lat, p.lng, p.alt, p.spd, p.ts, p.hd
FROM pts WHERE p IS NOT NULL
