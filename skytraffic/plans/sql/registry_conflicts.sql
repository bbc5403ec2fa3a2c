SELECT ICAO AS icao, count(*) AS n_rows, count(*) FILTER (WHERE Active = 'Y') AS n_active,
       coalesce(list_sort(list(DISTINCT Country) FILTER (WHERE Country IS NOT NULL)), []) AS countries,
       bool_or(Country IS NULL) AS has_null_country
FROM airline_registry WHERE ICAO IS NOT NULL AND ICAO <> 'N/A'
GROUP BY ICAO HAVING count(*) > 1
