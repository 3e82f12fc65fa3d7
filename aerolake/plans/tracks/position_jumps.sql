-- uses: track_steps
SELECT icao24, time_position, earlier.time_position AS previous_time_position, step_km AS distance_km,
       step_km * 1000 / step_seconds AS implied_speed
FROM track_steps
WHERE step_km > 10 AND implied_speed > 500
