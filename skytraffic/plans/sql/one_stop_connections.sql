, legs AS (
  SELECT flight_id, origin_iata AS o, destination_iata AS d, scheduled_departure AS dep, scheduled_arrival AS arr
  FROM latest_d
  WHERE origin_iata NOT IN ('', 'N/A') AND destination_iata NOT IN ('', 'N/A') AND origin_iata <> destination_iata
    AND scheduled_arrival > scheduled_departure
)
SELECT a.o, b.d, a.d, a.flight_id, b.flight_id, a.dep, b.arr, count(*) OVER (PARTITION BY a.o, b.d)
FROM legs a JOIN legs b ON a.d = b.o AND a.o <> b.d
  AND b.dep BETWEEN a.arr + INTERVAL 45 MINUTE AND a.arr + INTERVAL 6 HOUR
WHERE (a.o, b.d) NOT IN (SELECT (o, d) FROM legs)
QUALIFY row_number() OVER (PARTITION BY a.o, b.d ORDER BY b.arr - a.dep, a.flight_id, b.flight_id) = 1
