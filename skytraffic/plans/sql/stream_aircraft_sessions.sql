, kept AS (
  SELECT icao_24bit, flight_id, reported_at FROM flight_positions
  WHERE epoch(ingested_at) - epoch(reported_at) <= 7200
    AND icao_24bit IS NOT NULL AND icao_24bit <> '' AND icao_24bit <> 'N/A'
), marked AS (
  SELECT *, CASE WHEN epoch(reported_at) - epoch(lag(reported_at) OVER w) <= 1800 THEN 0 ELSE 1 END AS new_s
  FROM kept WINDOW w AS (PARTITION BY icao_24bit ORDER BY reported_at)
), sess AS (
  SELECT *, sum(new_s) OVER (PARTITION BY icao_24bit ORDER BY reported_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT icao_24bit, min(reported_at) AS session_start, max(reported_at) AS session_end,
       count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights
FROM sess GROUP BY icao_24bit, sid
