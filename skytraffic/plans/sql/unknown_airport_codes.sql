, ends AS (
  SELECT flight_id, origin_airport_iata AS code, true AS o FROM flight_positions
  UNION ALL
  SELECT flight_id, destination_airport_iata, false FROM flight_positions
)
SELECT code, count(DISTINCT flight_id) AS n_flights, bool_or(o) AS as_origin, bool_or(NOT o) AS as_destination
FROM ends
WHERE code IS NOT NULL AND code <> 'N/A'
  AND code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY code
