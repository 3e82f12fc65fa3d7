-- uses: track_steps, positions_at_airports
WITH changes AS (SELECT * FROM track_steps WHERE step_seconds <= 900 AND on_ground <> earlier.on_ground)
SELECT icao24, airport_iata, time_position, event_hour, landing
FROM (
    SELECT icao24, latitude, longitude, time_position, event_hour, true AS landing FROM changes WHERE on_ground
    UNION ALL
    SELECT icao24, earlier.latitude, earlier.longitude, earlier.time_position, earlier.event_hour, false
    FROM changes WHERE NOT on_ground
) JOIN positions_at_airports USING (latitude, longitude)
