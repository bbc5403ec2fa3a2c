, sample AS (
  SELECT airline_icao FROM flights
  WHERE regexp_full_match(flight_id, '[0-9a-fA-F]+')
    AND TRY_CAST('0x' || flight_id AS UHUGEINT) % 10 = 0
    AND airline_icao IS NOT NULL AND airline_icao <> 'N/A'
)
SELECT airline_icao, count(*) AS n_sampled, count(*) / sum(count(*)) OVER () AS share_est
FROM sample GROUP BY airline_icao
