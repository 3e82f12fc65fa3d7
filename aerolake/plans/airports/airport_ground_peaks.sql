-- uses: track_points, positions_at_airports
WITH placed AS (
    SELECT icao24, time_position, CASE WHEN on_ground THEN airport_iata END AS airport
    FROM track_points LEFT JOIN positions_at_airports USING (latitude, longitude)
    WHERE time_position <> 0
), spells AS (
    -- Each ground point holds until the next if that is at the same airport, and otherwise for its own second.
    SELECT airport, time_position AS begins, airport IS DISTINCT FROM lag(airport) OVER track AS arrives,
           airport IS DISTINCT FROM lead(airport) OVER track AS leaves, lead(time_position) OVER track IS NULL AS stays,
           if(leaves, time_position + 1, lead(time_position) OVER track) AS ends
    FROM placed
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
    QUALIFY airport IS NOT NULL
), moments AS (
    SELECT DISTINCT airport, unnest([moment, CAST(floor(moment / 86400) AS BIGINT) * 86400]) AS moment
    FROM (SELECT airport, begins AS moment FROM spells WHERE arrives UNION SELECT airport, ends FROM spells WHERE leaves)
), counted AS (
    SELECT m.airport, make_timestamp(moment * 1000000) AS instant, count(*) FILTER (moment < ends OR stays) AS present,
           count(*) FILTER (moment < ends) AS confirmed
    FROM moments m LEFT JOIN spells s ON s.airport = m.airport AND begins <= moment
    GROUP BY ALL
)
SELECT airport AS airport_iata, CAST(instant AS DATE) AS date, max(present) AS peak_aircraft,
       first(instant ORDER BY present DESC, instant) AS peak_at, max(confirmed) AS confirmed_peak
FROM counted
GROUP BY ALL
