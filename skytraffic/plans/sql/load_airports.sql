SELECT name, iata, icao, lat, lon, country, alt FROM airports_t
