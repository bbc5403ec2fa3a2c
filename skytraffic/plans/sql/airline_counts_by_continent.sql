, regional AS (
  SELECT o.continent, f.airline_icao, count(*) AS n_flights
  FROM flights f JOIN dim o ON o.iata = f.origin_airport_iata
                 JOIN dim d ON d.iata = f.destination_airport_iata
  WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
    AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
    AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
    AND o.continent = d.continent
    AND o.continent IN (SELECT continent FROM continents)
  GROUP BY 1, 2
)
SELECT continent, airline_icao, n_flights,
       airline_icao IN (SELECT icao FROM airlines_t WHERE icao IS NOT NULL) AS listed
FROM regional
