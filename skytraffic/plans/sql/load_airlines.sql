SELECT name, code, icao FROM airlines_t
