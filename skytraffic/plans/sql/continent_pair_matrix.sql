SELECT o.continent AS origin_continent, d.continent AS destination_continent, count(*) AS n_flights
FROM flights f JOIN dim o ON o.iata = f.origin_airport_iata
               JOIN dim d ON d.iata = f.destination_airport_iata
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
  AND o.continent IN (SELECT continent FROM continents)
  AND d.continent IN (SELECT continent FROM continents)
GROUP BY 1, 2
