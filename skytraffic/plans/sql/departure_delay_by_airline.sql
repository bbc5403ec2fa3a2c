, delays AS (
  SELECT f.airline_icao, (epoch(d.real_departure) - epoch(d.scheduled_departure)) / 60 AS dmin
  FROM flights f JOIN latest_d d ON d.flight_id = f.flight_id
  WHERE f.airline_icao IS NOT NULL AND f.airline_icao <> 'N/A'
    AND d.real_departure IS NOT NULL AND d.scheduled_departure IS NOT NULL
)
SELECT airline_icao, count(*) AS n_flights, avg(dmin) AS avg_delay_min,
       count(*) FILTER (WHERE dmin > 15) AS n_delayed_15
FROM delays GROUP BY airline_icao
