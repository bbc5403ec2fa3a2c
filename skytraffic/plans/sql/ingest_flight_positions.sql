SELECT * FROM flight_positions
WHERE flight_id IS NOT NULL AND flight_id <> '' AND reported_at IS NOT NULL AND poll_id IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude) AND NOT isnan(longitude)
QUALIFY row_number() OVER (PARTITION BY flight_id, poll_id ORDER BY ingested_at) = 1
