SELECT poll_id, count(DISTINCT flight_id) AS n_flights,
       count(DISTINCT flight_id) FILTER (WHERE on_ground = 0) AS n_airborne
FROM flight_positions WHERE poll_id IS NOT NULL GROUP BY poll_id
