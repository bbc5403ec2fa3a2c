, counts AS (
  SELECT airline_icao, origin_airport_iata AS origin_iata,
         destination_airport_iata AS destination_iata, count(*) AS n_flights
  FROM flights
  WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
    AND origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
    AND destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
  GROUP BY 1, 2, 3
), totals AS (
  SELECT airline_icao, sum(n_flights) AS airline_flights FROM counts GROUP BY 1
)
SELECT c.airline_icao, c.origin_iata, c.destination_iata, c.n_flights, t.airline_flights,
       c.n_flights / t.airline_flights AS share
FROM counts c JOIN totals t ON t.airline_icao = c.airline_icao
QUALIFY row_number() OVER (PARTITION BY c.airline_icao
                           ORDER BY c.n_flights DESC, c.origin_iata, c.destination_iata) = 1
