SELECT f.flight_id, 'origin' AS role, f.origin_airport_iata AS feed_code, d.origin_iata AS details_code
FROM flights f JOIN latest_d d ON d.flight_id = f.flight_id
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND d.origin_iata IS NOT NULL AND f.origin_airport_iata <> d.origin_iata
UNION ALL
SELECT f.flight_id, 'destination', f.destination_airport_iata, d.destination_iata
FROM flights f JOIN latest_d d ON d.flight_id = f.flight_id
WHERE f.destination_airport_iata IS NOT NULL AND f.destination_airport_iata <> 'N/A'
  AND d.destination_iata IS NOT NULL AND f.destination_airport_iata <> d.destination_iata
