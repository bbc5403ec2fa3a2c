SELECT icao_24bit, count(DISTINCT flight_id) AS n_flights,
       count(DISTINCT airline_icao) FILTER (WHERE airline_icao IS NOT NULL AND airline_icao <> 'N/A') AS n_airlines,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen
FROM flight_positions WHERE icao_24bit IS NOT NULL AND icao_24bit <> '' AND icao_24bit <> 'N/A'
GROUP BY icao_24bit
