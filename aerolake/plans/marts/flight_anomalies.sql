-- uses: low_altitude_anomalies, unusual_speed_anomalies
SELECT icao24, callsign, anomaly_type, detected_at, latitude, longitude, details, detected_at AS updated_at
FROM (SELECT * FROM low_altitude_anomalies UNION ALL BY NAME SELECT * FROM unusual_speed_anomalies)
QUALIFY row_number() OVER (PARTITION BY anomaly_type, icao24 ORDER BY seq DESC) = 1
