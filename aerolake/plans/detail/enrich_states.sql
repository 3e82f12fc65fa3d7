-- uses: enriched_reports
SELECT seq, icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track, vertical_rate,
       on_ground, airline_code, region, ingestion_ts, event_time, event_hour, event_date
FROM enriched_reports
