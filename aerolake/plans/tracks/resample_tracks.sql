-- uses: track_steps
WITH ticks AS (
    SELECT *, (second - earlier.time_position) / step_seconds AS progress, longitude - earlier.longitude AS turn,
           earlier.longitude + progress * (CASE WHEN abs(turn) > 180 THEN turn - 360 * sign(turn) ELSE turn END) AS east
    FROM (
        SELECT *, unnest([s FOR s IN range(earlier.time_position + 1, time_position) IF s % 60 = 0]) AS second
        FROM track_steps
        WHERE step_seconds <= 900 AND NOT jumped AND icao24 <> '000000'
    )
)
SELECT icao24, make_timestamp(second * 1000000) AS tick,
       earlier.latitude + progress * (latitude - earlier.latitude) AS latitude,
       CASE WHEN abs(east) > 180 THEN east - 360 * sign(east) ELSE east END AS longitude,
       earlier.baro_altitude + progress * (baro_altitude - earlier.baro_altitude) AS baro_altitude,
       step_seconds
FROM ticks
UNION ALL
SELECT icao24, event_time, latitude, longitude, baro_altitude, 0 FROM track_steps WHERE time_position % 60 = 0
