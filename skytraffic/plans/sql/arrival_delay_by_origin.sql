SELECT origin_iata, count(*) AS n_landed,
       avg((epoch(real_arrival) - epoch(scheduled_arrival)) / 60) AS avg_delay_min,
       max((epoch(real_arrival) - epoch(scheduled_arrival)) / 60) AS max_delay_min
FROM latest_d
WHERE origin_iata IS NOT NULL AND real_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL
GROUP BY origin_iata
