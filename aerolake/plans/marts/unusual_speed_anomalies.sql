-- uses: recent_facts
SELECT seq, icao24, coalesce(callsign, '') AS callsign, 'unusual_speed' AS anomaly_type, run_at AS detected_at,
       latitude, longitude, velocity, p95_threshold,
       CAST(json_object('velocity', velocity, 'p95_threshold', round_even(p95_threshold * 10, 0) / 10) AS VARCHAR)
           AS details
FROM (SELECT *, quantile_cont(velocity, 0.95) OVER () AS p95_threshold, count(velocity) OVER () AS n FROM recent_facts)
WHERE n > 10 AND velocity > p95_threshold
ORDER BY velocity DESC, icao24, seq
LIMIT 50
