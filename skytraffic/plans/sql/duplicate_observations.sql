SELECT flight_id, poll_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM flight_positions GROUP BY flight_id, poll_id HAVING count(*) > 1
