, mix AS (
  SELECT airline_icao, aircraft_code, count(*) AS n_flights,
         count(DISTINCT CASE WHEN icao_24bit <> '' AND icao_24bit <> 'N/A' THEN icao_24bit END) AS n_aircraft
  FROM flights
  WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A'
    AND aircraft_code IS NOT NULL AND aircraft_code <> 'N/A'
  GROUP BY 1, 2
)
SELECT airline_icao, aircraft_code, n_flights, n_aircraft,
       n_flights / sum(n_flights) OVER (PARTITION BY airline_icao) AS share
FROM mix
