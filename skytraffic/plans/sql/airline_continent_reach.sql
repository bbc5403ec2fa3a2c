, pairs AS (
  SELECT f.airline_icao, o.continent AS o_continent, d.continent AS d_continent
  FROM flights f
  JOIN dim o ON o.iata = f.origin_airport_iata
  JOIN dim d ON d.iata = f.destination_airport_iata
  WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
    AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
    AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
    AND o.continent IN (SELECT continent FROM continents)
    AND d.continent IN (SELECT continent FROM continents)
), touched AS (
  SELECT airline_icao, count(DISTINCT continent) AS n_continents
  FROM (SELECT airline_icao, o_continent AS continent FROM pairs
        UNION ALL
        SELECT airline_icao, d_continent FROM pairs)
  GROUP BY 1
)
SELECT p.airline_icao, count(*) AS n_flights, t.n_continents,
       count(*) FILTER (WHERE p.o_continent <> p.d_continent) AS n_intercontinental
FROM pairs p JOIN touched t ON t.airline_icao = p.airline_icao
GROUP BY p.airline_icao, t.n_continents
