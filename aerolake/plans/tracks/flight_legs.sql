-- uses: leg_points
SELECT icao24, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
       coalesce(sum(step_km) FILTER (continues), 0) AS distance_km, max(baro_altitude) AS max_altitude,
       arg_min(callsign, time_position) FILTER (callsign <> '') AS callsign
FROM leg_points
GROUP BY icao24, leg_start
