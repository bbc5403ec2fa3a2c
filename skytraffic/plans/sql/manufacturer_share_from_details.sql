, votes AS (
  SELECT aircraft_code, split_part(aircraft_model, ' ', 1) AS manufacturer, count(*) AS n
  FROM latest_d WHERE aircraft_model IS NOT NULL AND aircraft_code IS NOT NULL GROUP BY 1, 2
), code_man AS (
  SELECT aircraft_code, manufacturer FROM votes
  QUALIFY row_number() OVER (PARTITION BY aircraft_code ORDER BY n DESC, manufacturer ASC) = 1
), labelled AS (
  SELECT coalesce(c.manufacturer, 'unknown') AS manufacturer
  FROM flights f LEFT JOIN code_man c ON c.aircraft_code = f.aircraft_code
  WHERE f.aircraft_code IS NOT NULL AND f.aircraft_code <> 'N/A'
)
SELECT manufacturer, count(*) AS n_flights, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY manufacturer
