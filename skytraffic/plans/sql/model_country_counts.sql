SELECT f.aircraft_code, r.country, count(*) AS n_flights
FROM flights f JOIN airlines_t a ON a.icao = f.airline_icao JOIN registry_t r ON r.icao = a.icao
WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
  AND f.aircraft_code IS NOT NULL AND f.aircraft_code <> 'N/A'
GROUP BY 1, 2
