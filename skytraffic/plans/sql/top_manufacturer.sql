SELECT manufacturer, count(*) AS n_flights FROM (
  SELECT CASE WHEN starts_with(aircraft_code, 'A') THEN 'Airbus'
              WHEN starts_with(aircraft_code, 'B') THEN 'Boeing' END AS manufacturer
  FROM flights WHERE aircraft_code IS NOT NULL AND aircraft_code <> 'N/A')
WHERE manufacturer IS NOT NULL
GROUP BY 1 ORDER BY n_flights DESC, manufacturer ASC LIMIT 1
