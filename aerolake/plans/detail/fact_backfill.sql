-- uses: reports_by_first_run
SELECT seq, icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track, vertical_rate,
       on_ground, airline_code, region, ingestion_ts, run_at,
       count(DISTINCT seq) OVER (PARTITION BY icao24, time_position)
           - count(DISTINCT seq) OVER (PARTITION BY icao24, time_position, run_at) AS ignored_later
FROM reports_by_first_run
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY run_at, ingestion_ts DESC, seq DESC) = 1
