-- uses: current_positions
SELECT icao24, coalesce(callsign, '') AS callsign, airline_code, longitude, latitude, baro_altitude, velocity, true_track,
       coalesce((SELECT d.origin_country FROM aircraft_dim d WHERE d.icao24 = p.icao24 AND is_current
                 ORDER BY valid_from DESC LIMIT 1), '') AS origin_country,
       region, coalesce(event_time, run_at) AS last_seen, run_at AS updated_at
FROM current_positions p
