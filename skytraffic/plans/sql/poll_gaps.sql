, seq AS (
  SELECT zone, polled_at, http_status,
         lead(polled_at) OVER (PARTITION BY zone ORDER BY polled_at, poll_id) AS next_at
  FROM feed_polls
), gaps AS (
  SELECT *, CAST(epoch(next_at) - epoch(polled_at) AS BIGINT) AS gap_s FROM seq WHERE next_at IS NOT NULL
), cadence AS (
  SELECT zone, gap_s AS cadence_s FROM (
    SELECT zone, gap_s, count(*) AS n FROM gaps WHERE gap_s > 0 GROUP BY zone, gap_s)
  QUALIFY row_number() OVER (PARTITION BY zone ORDER BY n DESC, gap_s ASC) = 1
)
SELECT g.zone, g.polled_at AS gap_start, g.next_at AS gap_end, g.gap_s,
       (SELECT count(*) FROM feed_polls p WHERE p.zone = g.zone AND p.http_status <> 200
          AND p.polled_at BETWEEN g.polled_at - INTERVAL 1 HOUR AND g.polled_at) AS n_failed_before
FROM gaps g JOIN cadence c ON c.zone = g.zone
WHERE g.gap_s > 1.5 * c.cadence_s
