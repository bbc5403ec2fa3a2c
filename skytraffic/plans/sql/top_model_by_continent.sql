, counts AS (
  SELECT o.continent, f.aircraft_code, count(*) AS n_flights
  FROM flights f JOIN dim o ON o.iata = f.origin_airport_iata
  WHERE f.aircraft_code IS NOT NULL AND f.aircraft_code <> 'N/A'
    AND f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
    AND o.continent IN (SELECT continent FROM continents)
  GROUP BY 1, 2
)
SELECT continent, aircraft_code, n_flights FROM counts
QUALIFY row_number() OVER (PARTITION BY continent ORDER BY n_flights DESC, aircraft_code ASC) = 1
