SELECT airline_icao, count(*) AS n_flights,
       count(*) FILTER (WHERE flight_id IN (SELECT flight_id FROM flight_details)) AS n_with_details,
       count(*) FILTER (WHERE flight_id IN (SELECT flight_id FROM flight_details)) / count(*) AS coverage
FROM flights WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
GROUP BY airline_icao
