-- uses: leg_points
WITH legs AS (
    SELECT icao24, min(event_date) AS date, count(*) AS points, max(time_position) - leg_start AS seconds,
           coalesce(sum(step_km) FILTER (continues AND NOT jumped), 0) AS km,
           arg_min(airline_code, time_position) FILTER (callsign <> '') AS airline_code
    FROM leg_points
    GROUP BY icao24, leg_start
)
SELECT airline_code, date, CAST(sum(points) AS BIGINT) AS points, count(DISTINCT icao24) AS aircraft, count(*) AS flights,
       sum(seconds) / 3600 AS airborne_hours, sum(km) AS distance_km, flights / aircraft AS flights_per_aircraft,
       airborne_hours / aircraft AS hours_per_aircraft, distance_km / aircraft AS km_per_aircraft
FROM legs
WHERE airline_code <> '' AND icao24 <> '000000'
GROUP BY airline_code, date
UNION ALL BY NAME
SELECT date, CAST(sum(points) AS BIGINT) AS points FROM legs WHERE icao24 = '000000' GROUP BY date
