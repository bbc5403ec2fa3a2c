, ends AS (
  SELECT destination_airport_iata AS iata, 1 AS i, 0 AS o FROM flights
  WHERE destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
  UNION ALL
  SELECT origin_airport_iata, 0, 1 FROM flights
  WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
), flows AS (
  SELECT iata, sum(i)::BIGINT AS inbound, sum(o)::BIGINT AS outbound FROM ends GROUP BY iata
  HAVING sum(i) > 0 AND sum(o) > 0
), named AS (
  SELECT f.iata, a.name AS airport_name, f.inbound, f.outbound, f.inbound - f.outbound AS net_inbound
  FROM flows f JOIN airports_t a ON a.iata = f.iata
)
(SELECT 'max' AS extreme, * FROM named ORDER BY net_inbound DESC, iata ASC, airport_name ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'min' AS extreme, * FROM named ORDER BY net_inbound ASC, iata ASC, airport_name ASC NULLS LAST LIMIT 1)
