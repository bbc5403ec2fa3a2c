, counts AS (
  SELECT poll_id, airline_icao, count(DISTINCT flight_id) AS n_flights FROM flight_positions
  WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A' GROUP BY 1, 2
)
SELECT c.poll_id, c.airline_icao, a.name AS airline_name, c.n_flights
FROM counts c JOIN airlines_t a ON a.icao = c.airline_icao
QUALIFY row_number() OVER (PARTITION BY c.poll_id ORDER BY c.n_flights DESC, c.airline_icao ASC,
                           a.name ASC NULLS LAST) = 1
