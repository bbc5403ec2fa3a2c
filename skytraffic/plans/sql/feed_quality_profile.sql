, cells AS (
  SELECT unnest(['flight_id', 'icao_24bit', 'squawk', 'aircraft_code', 'registration',
                 'origin_airport_iata', 'destination_airport_iata', 'number', 'airline_iata',
                 'callsign', 'airline_icao']) AS column_name,
         unnest([flight_id, icao_24bit, squawk, aircraft_code, registration, origin_airport_iata,
                 destination_airport_iata, number, airline_iata, callsign, airline_icao]) AS value
  FROM flight_positions
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value = 'N/A') AS n_na, count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(value, '\s+')) AS n_blank,
       count(DISTINCT value) AS n_distinct
FROM cells GROUP BY column_name
