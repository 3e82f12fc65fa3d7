-- uses: facts
SELECT event_date AS date, region, airline_code, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       avg(velocity) AS avg_speed
FROM facts
WHERE event_time IS NOT NULL
GROUP BY CUBE (event_date, region, airline_code)
HAVING count(*) > 0
