-- uses: recent_facts, low_facts
SELECT seq, icao24, coalesce(callsign, '') AS callsign, 'low_altitude' AS anomaly_type, run_at AS detected_at,
       latitude, longitude, baro_altitude, CAST(json_object('baro_altitude', baro_altitude) AS VARCHAR) AS details
FROM recent_facts SEMI JOIN low_facts USING (seq)
