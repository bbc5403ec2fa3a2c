SELECT airline_id, icao, country, active FROM registry_t
