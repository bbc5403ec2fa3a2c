, marked AS (
  SELECT *, row_number() OVER w = 1
         OR callsign IS DISTINCT FROM lag(callsign) OVER w
         OR origin_airport_iata IS DISTINCT FROM lag(origin_airport_iata) OVER w
         OR destination_airport_iata IS DISTINCT FROM lag(destination_airport_iata) OVER w AS changed
  FROM obs WINDOW w AS (PARTITION BY flight_id ORDER BY reported_at, poll_id)
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY flight_id ORDER BY reported_at, poll_id ROWS UNBOUNDED PRECEDING) AS version
  FROM marked
), versions AS (
  SELECT flight_id, version, callsign, origin_airport_iata, destination_airport_iata,
         min(reported_at) AS valid_from, count(*) AS n
  FROM numbered GROUP BY ALL
)
SELECT flight_id, version, callsign, origin_airport_iata, destination_airport_iata, valid_from,
       lead(valid_from) OVER (PARTITION BY flight_id ORDER BY version), n
FROM versions
