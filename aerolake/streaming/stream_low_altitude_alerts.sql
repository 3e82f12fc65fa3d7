-- uses: stream_to_staging
SELECT msg_offset, icao24, coalesce(callsign, '') AS callsign, time_position, latitude, longitude, baro_altitude
FROM stream_to_staging p
WHERE icao24 IS NOT NULL AND baro_altitude > 0 AND baro_altitude < 500 AND NOT coalesce(on_ground, false)
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM airports a
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) < 50
  )
