, ends AS (
  SELECT destination_airport_iata AS iata, 1 AS i, 0 AS o FROM flights
  WHERE destination_airport_iata IS NOT NULL AND destination_airport_iata <> 'N/A'
  UNION ALL
  SELECT origin_airport_iata, 0, 1 FROM flights
  WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
), flows AS (
  SELECT iata, count(*) AS movements, sum(o)::BIGINT AS departures, sum(i)::BIGINT AS arrivals
  FROM ends GROUP BY iata
)
SELECT row_number() OVER (ORDER BY movements DESC, iata ASC) AS rank, iata, movements, departures, arrivals
FROM flows ORDER BY rank LIMIT 20
