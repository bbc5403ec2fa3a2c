, reports AS (
  SELECT * FROM flight_positions WHERE ingested_at - reported_at <= INTERVAL 2 HOUR
  QUALIFY row_number() OVER (PARTITION BY flight_id, poll_id ORDER BY ingested_at) = 1
)
SELECT r.flight_id, r.poll_id, d.fetched_at, r.reported_at, epoch_us(d.fetched_at - r.reported_at) / 1e6,
       r.latitude, r.longitude, r.altitude, d.status_text, d.estimated_arrival
FROM reports r JOIN (SELECT DISTINCT flight_id, fetched_at, status_text, estimated_arrival FROM flight_details) d
  ON r.flight_id = d.flight_id AND d.fetched_at BETWEEN r.reported_at - INTERVAL 10 MINUTE AND r.reported_at + INTERVAL 10 MINUTE
