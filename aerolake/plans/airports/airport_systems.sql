-- uses: near_facts
WITH RECURSIVE links AS (
    SELECT p.iata AS one, a.iata AS other
    FROM airports p JOIN airports a
      ON 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) <= 100
), reached (airport_iata, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT airport_iata, links.other FROM reached JOIN links ON links.one = reached.other
), visitors AS (SELECT DISTINCT airport_iata AS other, icao24 FROM near_facts)
SELECT airport_iata, min(other) AS system_iata, count(DISTINCT other) AS system_airports,
       count(icao24) FILTER (other = airport_iata) AS airport_aircraft, count(DISTINCT icao24) AS system_aircraft
FROM reached LEFT JOIN visitors USING (other)
GROUP BY airport_iata
