-- uses: facts
SELECT seq, icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track, vertical_rate,
       on_ground, airline_code, region, ingestion_ts, true AS is_new
FROM facts f
WHERE NOT EXISTS (
    SELECT 1 FROM stored_facts s WHERE s.icao24 = f.icao24 AND s.time_position IS NOT DISTINCT FROM f.time_position
)
UNION ALL
SELECT seq, icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity, true_track, vertical_rate,
       on_ground,
       coalesce(upper(regexp_extract(callsign, '^[\t-\r\x{85}\p{Z}]*(\p{L}{3})', 1)), ''),
       coalesce((SELECT arg_min(region, priority) FROM region_boxes
                 WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max), 'Other'),
       make_timestamp(epoch_us(ingestion_ts)),
       false
FROM stored_facts
