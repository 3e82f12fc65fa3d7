-- uses: approach_legs, approach_landings
WITH turns AS (
    SELECT *, sum(turn) OVER (PARTITION BY icao24, leg ORDER BY second) AS turned
    FROM (
        SELECT *, coalesce(((course - lag(course) OVER (PARTITION BY icao24, leg ORDER BY second)) % 360 + 540) % 360 - 180, 0) AS turn
        FROM approach_legs WHERE NOT on_ground AND course IS NOT NULL
    )
), looping AS (
    SELECT DISTINCT icao24, leg, unnest(range(a.second, b.second)) AS second
    FROM turns a JOIN turns b USING (icao24, leg)
    WHERE b.second - a.second BETWEEN 1 AND 600 AND abs(b.turned - a.turned) >= 300
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 3
), held AS (
    SELECT icao24, landed_at, airport_iata, date_trunc('hour', landed_at) AS hour,
           make_timestamp(1000000 * min(second)) AS started_at, make_timestamp(1000000 * (max(second) + 1)) AS ended_at,
           count(*) AS lost_seconds
    FROM approach_landings JOIN looping USING (icao24, leg)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY airport_iata, hour) AS hour_holds,
       CAST(sum(lost_seconds) OVER (PARTITION BY airport_iata, hour) AS BIGINT) AS hour_lost_seconds
FROM held
