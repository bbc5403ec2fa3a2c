SELECT flight_id, squawk, min(reported_at) AS first_at, arg_min(poll_id, (reported_at, poll_id)) AS poll_id
FROM flight_positions WHERE squawk IN ('7500', '7600', '7700')
GROUP BY flight_id, squawk
