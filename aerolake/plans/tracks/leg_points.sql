-- uses: track_steps
SELECT *, max(time_position) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY time_position) AS leg_start
FROM (SELECT *, coalesce(NOT earlier.on_ground AND step_seconds <= 900, false) AS continues FROM track_steps)
WHERE NOT on_ground
