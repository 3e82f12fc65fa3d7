-- uses: track_points
-- Each point with its predecessor, and the seconds and kilometres from there.
SELECT *, time_position - earlier.time_position AS step_seconds,
       pow(sin(radians(latitude - earlier.latitude) / 2), 2)
           + cos(radians(earlier.latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - earlier.longitude) / 2), 2)
           AS h,
       2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS step_km,
       step_km > greatest(10, step_seconds / 2) AS jumped
FROM (
    SELECT *, lag(struct_pack(seq, time_position, event_hour, latitude, longitude, baro_altitude, on_ground, region))
                  OVER (PARTITION BY icao24 ORDER BY time_position) AS earlier
    FROM track_points
)
