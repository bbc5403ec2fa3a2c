, ends AS (
  SELECT destination_airport_iata AS iata, 1 AS i, 0 AS o FROM flights
  WHERE destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
  UNION ALL
  SELECT origin_airport_iata, 0, 1 FROM flights
  WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
)
SELECT iata, sum(i)::BIGINT AS inbound, sum(o)::BIGINT AS outbound, (sum(i) - sum(o))::BIGINT AS net_inbound
FROM ends GROUP BY iata
