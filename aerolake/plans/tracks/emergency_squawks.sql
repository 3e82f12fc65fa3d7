WITH declared AS (
    SELECT DISTINCT *, CASE WHEN last_contact BETWEEN -9223372036 AND 9223372036 THEN last_contact
                            WHEN time_position BETWEEN -9223372036 AND 9223372036 THEN time_position END AS heard
    FROM approach_states
    WHERE squawk IN ('7500', '7600', '7700') AND heard IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 900) OVER (PARTITION BY icao24, squawk ORDER BY heard, seq) AS episode
    FROM (SELECT *, heard - lag(heard) OVER (PARTITION BY icao24, squawk ORDER BY heard, seq) AS silence FROM declared)
)
SELECT icao24, squawk, CASE squawk WHEN '7500' THEN 'hijack' WHEN '7600' THEN 'radio_failure' ELSE 'general' END AS emergency,
       make_timestamp(1000000 * min(heard)) AS started_at, make_timestamp(1000000 * max(heard)) AS ended_at,
       count(*) AS reports, first(callsign ORDER BY heard, seq) FILTER (callsign <> '') AS callsign,
       last(latitude ORDER BY heard, seq) FILTER (latitude + longitude IS NOT NULL) AS latitude,
       last(longitude ORDER BY heard, seq) FILTER (latitude + longitude IS NOT NULL) AS longitude
FROM numbered
GROUP BY icao24, squawk, episode
