, regional AS (
  SELECT o.continent, count(*) AS n
  FROM flights f JOIN dim o ON o.iata = f.origin_airport_iata
                 JOIN dim d ON d.iata = f.destination_airport_iata
  WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
    AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
    AND f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
    AND o.continent = d.continent
  GROUP BY 1
)
SELECT c.continent, coalesce(r.n, 0) AS n_regional, coalesce(r.n, 0) > 0 AS has_regional
FROM continents c LEFT JOIN regional r ON r.continent = c.continent
