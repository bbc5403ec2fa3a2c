, legs AS (
  SELECT flight_id, origin_iata AS o, destination_iata AS d, scheduled_departure AS dep, scheduled_arrival AS arr
  FROM latest_d
  WHERE origin_iata NOT IN ('', 'N/A') AND destination_iata NOT IN ('', 'N/A') AND origin_iata <> destination_iata
    AND scheduled_arrival > scheduled_departure
), hub AS (SELECT o FROM legs GROUP BY o ORDER BY count(*) DESC, o LIMIT 1), taken AS (
  WITH RECURSIVE journeys AS (
    SELECT * FROM legs WHERE o = (SELECT o FROM hub)
    UNION
    SELECT b.* FROM journeys a JOIN legs b ON a.d = b.o AND b.dep >= a.arr + INTERVAL 45 MINUTE
  )
  SELECT * FROM journeys
)
SELECT d, arr, flight_id, o, dep FROM taken WHERE d <> (SELECT o FROM hub)
QUALIFY row_number() OVER (PARTITION BY d ORDER BY arr, flight_id) = 1
