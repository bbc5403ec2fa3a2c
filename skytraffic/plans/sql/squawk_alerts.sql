SELECT flight_id, squawk, arg_min(callsign, (reported_at, ingested_at, poll_id)) AS callsign,
       min(reported_at) AS first_at, max(reported_at) AS last_at, count(DISTINCT poll_id) AS n_polls
FROM flight_positions WHERE squawk IN ('7500', '7600', '7700')
GROUP BY flight_id, squawk
