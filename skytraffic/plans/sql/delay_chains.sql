, legs AS (
  SELECT registration, flight_id, real_departure, epoch_us(real_departure - scheduled_departure) / 6e7 AS delay
  FROM latest_d
  WHERE registration NOT IN ('', 'N/A') AND scheduled_departure IS NOT NULL AND real_departure IS NOT NULL
), numbered AS (
  SELECT *, lag(delay) OVER w AS before, count(*) FILTER (delay <= 0) OVER w AS run
  FROM legs WINDOW w AS (PARTITION BY registration ORDER BY real_departure, flight_id)
)
SELECT registration, arg_min(flight_id, (real_departure, flight_id)), arg_max(flight_id, (real_departure, flight_id)),
       count(*), min(real_departure), arg_min(delay, (real_departure, flight_id)), arg_max(delay, (real_departure, flight_id)),
       sum(CASE WHEN before > 0 THEN least(delay, before) ELSE 0 END)
FROM numbered WHERE delay > 0 GROUP BY registration, run HAVING count(*) > 1
