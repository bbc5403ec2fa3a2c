SELECT o.country AS origin_country, d.country AS destination_country, count(*) AS n_flights
FROM flights f JOIN airports_t o ON o.iata = f.origin_airport_iata
               JOIN airports_t d ON d.iata = f.destination_airport_iata
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
GROUP BY 1, 2
