, listed AS (
  SELECT ICAO AS icao, min(Name) AS name FROM airlines WHERE ICAO NOT IN ('', '\N', 'N/A') GROUP BY ICAO
), registered AS (
  SELECT *, count(*) OVER (PARTITION BY ICAO) AS n FROM airline_registry WHERE ICAO NOT IN ('', '\N', 'N/A')
  QUALIFY row_number() OVER (PARTITION BY ICAO ORDER BY Active IS NOT DISTINCT FROM 'Y' DESC, airline_id) = 1
)
SELECT coalesce(l.icao, r.ICAO), CASE WHEN l.icao IS NULL THEN r.Name ELSE l.name END, r.Country, r.Active, l.icao IS NOT NULL, coalesce(r.n, 0)
FROM listed l FULL JOIN registered r ON l.icao = r.ICAO
