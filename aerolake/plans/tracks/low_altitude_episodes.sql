-- uses: track_steps, low_facts
WITH low AS (
    SELECT *, coalesce(earlier.seq IN (SELECT seq FROM low_facts) AND step_seconds <= 900, false) AS continues
    FROM track_steps SEMI JOIN low_facts USING (seq)
)
SELECT icao24, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
       min(baro_altitude) AS min_altitude,
       arg_min(latitude, time_position) AS latitude, arg_min(longitude, time_position) AS longitude
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY time_position) AS episode FROM low)
GROUP BY icao24, episode
