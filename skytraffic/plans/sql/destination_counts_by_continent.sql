SELECT d.continent, d.name AS airport_name, count(*) AS n_flights
FROM flights f JOIN dim d ON d.iata = f.destination_airport_iata
WHERE f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
  AND d.continent IN (SELECT continent FROM continents)
GROUP BY 1, 2
