, stops AS (
  SELECT f.icao_24bit, s.first_seen, f.flight_id, side.i, CASE side.i WHEN 0 THEN origin_airport_iata ELSE destination_airport_iata END AS code
  FROM flights f JOIN (SELECT flight_id, min(reported_at) AS first_seen FROM flight_positions GROUP BY flight_id) s
    ON f.flight_id IS NOT DISTINCT FROM s.flight_id
  CROSS JOIN (VALUES (0), (1)) side(i)
  WHERE f.icao_24bit NOT IN ('', 'N/A')
), lists AS (
  SELECT icao_24bit, list(code ORDER BY first_seen, flight_id, i) AS codes
  FROM (SELECT *, lag(code) OVER (PARTITION BY icao_24bit ORDER BY first_seen, flight_id, i) AS before
        FROM stops WHERE code NOT IN ('', 'N/A'))
  WHERE before IS DISTINCT FROM code GROUP BY icao_24bit
), parts AS (
  SELECT icao_24bit, codes[a.a:b.b] AS airports
  FROM lists, unnest(range(1, len(codes))) a(a), unnest(range(a.a + 1, len(codes) + 1)) b(b)
)
SELECT airports, count(DISTINCT icao_24bit), count(*) FROM parts GROUP BY airports HAVING count(DISTINCT icao_24bit) > 1
