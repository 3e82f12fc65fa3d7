-- uses: enriched_reports
SELECT icao24, seq, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track, on_ground,
       ingestion_ts
FROM enriched_reports
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST, ingestion_ts DESC NULLS LAST, seq DESC
) = 1
