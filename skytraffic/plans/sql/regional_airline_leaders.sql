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
), named AS (
  SELECT r.continent, r.airline_icao, a.name AS airline_name, r.n_flights,
         row_number() OVER (PARTITION BY r.continent ORDER BY r.n_flights DESC,
                            r.airline_icao ASC NULLS LAST, a.name ASC NULLS LAST) AS rn
  FROM regional r JOIN airlines_t a ON a.icao = r.airline_icao
)
SELECT c.continent, n.airline_icao, n.airline_name, coalesce(n.n_flights, 0) AS n_flights
FROM continents c LEFT JOIN named n ON n.continent = c.continent AND n.rn = 1
