SELECT f.flight_id, f.callsign, f.airline_icao, f.aircraft_code,
       CASE WHEN starts_with(f.aircraft_code, 'A') THEN 'Airbus'
            WHEN starts_with(f.aircraft_code, 'B') THEN 'Boeing' END AS manufacturer,
       f.ground_speed,
       f.origin_airport_iata AS origin_iata, o.country AS origin_country, o.continent AS origin_continent,
       f.destination_airport_iata AS destination_iata, d.country AS destination_country,
       d.continent AS destination_continent
FROM flights f LEFT JOIN dim o ON o.iata = f.origin_airport_iata
               LEFT JOIN dim d ON d.iata = f.destination_airport_iata
