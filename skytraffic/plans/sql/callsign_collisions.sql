, spans AS (
  SELECT callsign, flight_id, min(reported_at) AS s, max(reported_at) AS e FROM flight_positions
  WHERE callsign IS NOT NULL AND callsign <> '' AND callsign <> 'N/A'
  GROUP BY callsign, flight_id
)
SELECT a.callsign, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM spans a JOIN spans b ON a.callsign = b.callsign AND a.flight_id < b.flight_id
WHERE greatest(a.s, b.s) <= least(a.e, b.e)
