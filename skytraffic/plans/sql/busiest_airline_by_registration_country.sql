, counts AS (
  SELECT r.country, f.airline_icao, count(*) AS n_flights
  FROM flights f JOIN airlines_t a ON a.icao = f.airline_icao JOIN registry_t r ON r.icao = a.icao
  WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
  GROUP BY 1, 2
)
SELECT country, airline_icao, n_flights FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY n_flights DESC, airline_icao ASC) = 1
