WITH latest AS (
    SELECT * FROM approach_states
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY ingestion_ts DESC NULLS LAST, seq DESC) = 1
), points AS (
    SELECT icao24, time_position AS second, latitude, longitude, on_ground, baro_altitude, velocity,
           CAST(floor(true_track) AS BIGINT) AS course,
           coalesce(NOT lag(on_ground) OVER track AND second - lag(time_position) OVER track <= 900, false) AS follows_flight
    FROM latest
    WHERE icao24 <> '000000' AND second BETWEEN -9223372036 AND 9223372036 AND latitude + longitude IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
)
-- A landing's ground point gets the number of the leg before it.
SELECT *, count(*) FILTER (NOT follows_flight) OVER (PARTITION BY icao24 ORDER BY second) AS leg FROM points
