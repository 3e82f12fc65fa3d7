-- uses: approach_legs, approach_landings
WITH flown AS (
    SELECT *, lag(baro_altitude) OVER flight <= baro_altitude + 25.0 * (second - lag(second) OVER flight)
          AND lead(baro_altitude) OVER flight <= baro_altitude + 25.0 * (lead(second) OVER flight - second) AS reachable
    FROM approach_legs WHERE NOT on_ground AND baro_altitude IS NOT NULL
    WINDOW flight AS (PARTITION BY icao24, leg ORDER BY second)
), dips AS (
    SELECT icao24, leg, p.second, p.latitude, p.longitude, p.baro_altitude
    FROM flown p JOIN flown o USING (icao24, leg)
    WHERE p.reachable AND coalesce(p.velocity, 0) <= 120 AND abs(o.second - p.second) <= 180
    GROUP BY icao24, leg, p.second, p.latitude, p.longitude, p.baro_altitude
    HAVING bool_and((o.baro_altitude, o.second) >= (p.baro_altitude, p.second))
       AND count(*) FILTER (o.second < p.second AND o.baro_altitude >= p.baro_altitude + 150) >= 2
       AND count(*) FILTER (o.second > p.second AND o.baro_altitude >= p.baro_altitude + 150) >= 2
), missed AS (
    SELECT icao24, leg, make_timestamp(1000000 * second) AS lowest_at, iata, baro_altitude,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) AS km
    FROM dips p JOIN airports a ON p.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE km <= 5
    QUALIFY row_number() OVER (PARTITION BY icao24, second ORDER BY km, iata) = 1
)
SELECT icao24, lowest_at, iata AS airport_iata, date_trunc('hour', lowest_at) AS hour, baro_altitude AS lowest_altitude,
       CASE WHEN l.airport_iata = iata THEN 'landed' WHEN l.airport_iata <> iata THEN 'diverted' ELSE 'unknown' END AS outcome,
       l.airport_iata AS landing_iata, date_diff('second', lowest_at, landed_at) AS lost_seconds,
       count(*) OVER (PARTITION BY iata, date_trunc('hour', lowest_at)) AS hour_go_arounds
FROM missed LEFT JOIN approach_landings l USING (icao24, leg)
