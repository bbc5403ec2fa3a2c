, kept AS (
  SELECT f.flight_id, f.reported_at, d.continent
  FROM flight_positions f JOIN dim d ON d.iata = f.origin_airport_iata
  WHERE f.on_ground = 0 AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
    AND epoch(f.ingested_at) - epoch(f.reported_at) <= 7200
    AND d.continent IN (SELECT continent FROM continents)
)
SELECT to_timestamp(floor(epoch(reported_at) / 900) * 900 - k * 900) AS window_start, continent,
       count(DISTINCT flight_id) AS n_airborne
FROM kept, range(4) AS t(k)
GROUP BY 1, 2
