-- uses: facts_by_run, low_facts, speed_threshold_history
WITH picked AS (
    SELECT *, 'low_altitude' AS anomaly_type, json_object('baro_altitude', baro_altitude) AS details
    FROM facts_by_run SEMI JOIN low_facts USING (seq)
    UNION ALL
    SELECT f.*, 'unusual_speed', json_object('velocity', velocity, 'p95_threshold', round_even(p95_threshold * 10, 0) / 10)
    FROM facts_by_run f JOIN speed_threshold_history t ON t.run_at = f.run_at
    WHERE velocity > p95_threshold
    QUALIFY row_number() OVER (PARTITION BY f.run_at ORDER BY velocity DESC, icao24, seq) <= 50
)
SELECT icao24, coalesce(callsign, '') AS callsign, anomaly_type, run_at AS detected_at, latitude, longitude,
       CAST(details AS VARCHAR) AS details
FROM picked
WHERE run_at <= TIMESTAMP '2024-02-01 12:00:00'
QUALIFY row_number() OVER (PARTITION BY anomaly_type, run_at, icao24 ORDER BY seq DESC) = 1
