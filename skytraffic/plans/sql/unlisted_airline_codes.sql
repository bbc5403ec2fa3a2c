SELECT airline_icao, count(DISTINCT flight_id) AS n_flights,
       airline_icao IN (SELECT ICAO FROM airline_registry WHERE ICAO IS NOT NULL) AS in_registry
FROM flight_positions
WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
  AND airline_icao NOT IN (SELECT ICAO FROM airlines WHERE ICAO IS NOT NULL)
GROUP BY airline_icao
