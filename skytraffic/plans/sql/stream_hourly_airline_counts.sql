SELECT to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS window_start, airline_icao,
       count(DISTINCT flight_id) AS n_flights
FROM flight_positions
WHERE epoch(ingested_at) - epoch(reported_at) <= 7200
  AND airline_icao IS NOT NULL AND airline_icao <> 'N/A'
GROUP BY 1, 2
