SELECT name, iata, icao, lat, lon, country, alt, continent FROM dim
