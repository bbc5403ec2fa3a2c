SELECT o.continent, avg(f.ground_speed) AS avg_ground_speed
FROM flights f JOIN dim o ON o.iata = f.origin_airport_iata
WHERE f.origin_airport_iata IS NOT NULL AND f.origin_airport_iata <> 'N/A'
  AND o.continent IN (SELECT continent FROM continents)
GROUP BY 1
