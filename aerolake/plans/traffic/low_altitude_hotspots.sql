-- uses: low_facts
WITH RECURSIVE located AS (
    SELECT icao24, CAST(floor(latitude * 8) AS INTEGER) AS y, CAST(floor(longitude * 8) AS INTEGER) AS x FROM low_facts
), dense AS (
    SELECT y, x FROM located GROUP BY y, x HAVING count(*) >= 3
), reached (y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reached r JOIN dense d ON abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1
)
SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft
FROM located JOIN (SELECT y, x, min([to_y, to_x]) AS lowest FROM reached GROUP BY y, x) USING (y, x)
GROUP BY lowest
