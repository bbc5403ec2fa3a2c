, seq AS (
  SELECT *, lag(on_ground) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id) AS prev
  FROM (SELECT * FROM flight_positions WHERE ingested_at - reported_at <= INTERVAL 2 HOUR
        QUALIFY row_number() OVER (PARTITION BY flight_id, poll_id ORDER BY ingested_at) = 1)
  WHERE on_ground IS NOT NULL
)
SELECT flight_id, CASE WHEN on_ground = 0 THEN 'takeoff' ELSE 'landing' END AS event,
       reported_at AS event_at, poll_id, latitude, longitude
FROM seq WHERE prev IS NOT NULL AND prev <> on_ground
