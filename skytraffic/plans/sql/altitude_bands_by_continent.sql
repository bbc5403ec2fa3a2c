, banded AS (
  SELECT origin_airport_iata, CAST(floor(altitude / 10000.0) * 10000 AS BIGINT) AS band_floor
  FROM flights
  WHERE on_ground = 0 AND altitude IS NOT NULL
    AND origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A'
)
SELECT o.continent, b.band_floor, count(*) AS n_flights
FROM banded b JOIN dim o ON o.iata = b.origin_airport_iata
WHERE o.continent IN (SELECT continent FROM continents)
GROUP BY 1, 2
