SELECT airline_icao, count(*) AS n_flights,
       airline_icao IN (SELECT icao FROM airlines_t WHERE icao IS NOT NULL) AS listed
FROM flights WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
GROUP BY airline_icao
