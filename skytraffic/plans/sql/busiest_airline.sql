SELECT c.airline_icao, a.name AS airline_name, c.n AS n_flights
FROM (SELECT airline_icao, count(*) AS n FROM flights
      WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A' GROUP BY airline_icao) c
JOIN airlines_t a ON a.icao = c.airline_icao
ORDER BY n_flights DESC, airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST
LIMIT 1
