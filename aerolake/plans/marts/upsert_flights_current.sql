-- uses: facts_by_run
SELECT icao24, coalesce(callsign, '') AS callsign, longitude, latitude, baro_altitude, velocity, true_track,
       coalesce(event_time, run_at) AS last_seen, run_at AS updated_at, run_at = max(run_at) OVER () AS in_newest_run
FROM facts_by_run
WHERE run_at IN ('2024-02-01 11:20:00', '2024-02-01 11:40:00', '2024-02-01 11:55:00', '2024-02-01 12:00:00')
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY run_at DESC, time_position DESC NULLS LAST) = 1
