SELECT split_part(aircraft_model, ' ', 1) AS manufacturer, count(*) AS n_flights,
       count(DISTINCT aircraft_code) AS n_codes
FROM latest_d WHERE aircraft_model IS NOT NULL GROUP BY 1
