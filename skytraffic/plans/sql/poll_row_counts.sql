, landed AS (
  SELECT poll_id, count(DISTINCT flight_id) AS n FROM flight_positions
  WHERE poll_id IS NOT NULL GROUP BY poll_id
)
SELECT coalesce(p.poll_id, l.poll_id) AS poll_id, p.zone, p.polled_at, p.http_status,
       coalesce(l.n, 0) AS n_flights, p.poll_id IS NOT NULL AS logged
FROM feed_polls p FULL OUTER JOIN landed l ON l.poll_id = p.poll_id
