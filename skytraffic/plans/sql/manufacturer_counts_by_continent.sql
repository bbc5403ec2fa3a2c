SELECT o.continent, m.manufacturer, count(*) AS n_flights
FROM (SELECT origin_airport_iata,
             CASE WHEN starts_with(aircraft_code, 'A') THEN 'Airbus'
                  WHEN starts_with(aircraft_code, 'B') THEN 'Boeing' END AS manufacturer
      FROM flights WHERE aircraft_code IS NOT NULL AND aircraft_code <> 'N/A'
        AND origin_airport_iata IS NOT NULL AND origin_airport_iata <> 'N/A') m
JOIN dim o ON o.iata = m.origin_airport_iata
WHERE m.manufacturer IS NOT NULL AND o.continent IN (SELECT continent FROM continents)
GROUP BY 1, 2
