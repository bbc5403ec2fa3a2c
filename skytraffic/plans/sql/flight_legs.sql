SELECT flight_id, min(reported_at) AS first_seen, max(reported_at) AS last_seen,
       count(DISTINCT poll_id) AS n_polls, max(altitude) AS max_altitude,
       max(ground_speed) AS max_ground_speed, coalesce(bool_or(on_ground = 0), false) AS ever_airborne
FROM flight_positions GROUP BY flight_id
