SELECT origin_airport_iata AS origin_iata, destination_airport_iata AS destination_iata, count(*) AS n_flights
FROM flights
WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
  AND destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
GROUP BY 1, 2
