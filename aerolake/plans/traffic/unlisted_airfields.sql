-- uses: facts, catchment_positions
WITH RECURSIVE located AS (
    SELECT f.*, floor(f.latitude * 32) AS y, floor(f.longitude * 32) AS x
    FROM facts f ANTI JOIN (SELECT * FROM catchment_positions WHERE distance_km < 10) USING (latitude, longitude)
    WHERE on_ground AND velocity < 20 AND abs(f.latitude) + abs(f.longitude) > 0
), dense AS (
    SELECT y, x FROM located GROUP BY y, x HAVING count(*) >= 3
), reached (y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reached r JOIN dense d ON abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1
)
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude,
       avg(baro_altitude) FILTER (baro_altitude BETWEEN -500 AND 5000) AS elevation,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM located JOIN (SELECT y, x, min([to_y, to_x]) AS lowest FROM reached GROUP BY y, x) USING (y, x)
GROUP BY lowest
HAVING count(DISTINCT icao24) >= 2
