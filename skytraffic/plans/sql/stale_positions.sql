SELECT flight_id, count(*) AS n_obs, count(*) FILTER (WHERE stale) AS n_stale FROM (
  SELECT flight_id, reported_at = lag(reported_at) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id) AS stale
  FROM obs)
GROUP BY flight_id
