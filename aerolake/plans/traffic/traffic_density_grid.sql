-- uses: facts
SELECT zoom, CAST(floor(latitude / size) AS INTEGER) AS cell_y, CAST(floor(longitude / size) AS INTEGER) AS cell_x,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft, avg(baro_altitude) AS avg_altitude
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4e0, 1e0, 25e-2]) AS size FROM facts)
WHERE NOT on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
