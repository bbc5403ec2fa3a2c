, lost AS (
  SELECT iata, country FROM airports_t a
  WHERE NOT EXISTS (SELECT 1 FROM geo g WHERE g.country = a.country)
)
SELECT 'origin' AS role, l.country, count(*) AS n_flights
FROM flights f JOIN lost l ON l.iata = f.origin_airport_iata
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
GROUP BY 2
UNION ALL
SELECT 'destination' AS role, l.country, count(*) AS n_flights
FROM flights f JOIN lost l ON l.iata = f.destination_airport_iata
WHERE f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
GROUP BY 2
