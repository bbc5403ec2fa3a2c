SELECT f.airline_icao, count(*) AS n_flights,
       count(*) FILTER (WHERE o.country IS NOT NULL AND o.country = d.country) AS n_domestic,
       count(*) FILTER (WHERE o.country IS NOT NULL AND o.country = d.country) / count(*) AS domestic_share
FROM flights f JOIN airports_t o ON o.iata = f.origin_airport_iata
               JOIN airports_t d ON d.iata = f.destination_airport_iata
WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
  AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
GROUP BY 1
