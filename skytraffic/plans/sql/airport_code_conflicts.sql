SELECT iata, count(*) AS n_rows,
       coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       count(DISTINCT country) AS n_countries
FROM airports WHERE iata IS NOT NULL AND iata <> ''
GROUP BY iata HAVING count(*) > 1
