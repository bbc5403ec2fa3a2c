SELECT to_timestamp(floor(epoch(f.reported_at) / 3600) * 3600) AS hour_start, d.continent,
       count(DISTINCT f.flight_id) AS n_flights
FROM flight_positions f JOIN dim d ON d.iata = f.origin_airport_iata
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND d.continent IN (SELECT continent FROM continents)
GROUP BY 1, 2
