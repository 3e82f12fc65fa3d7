-- uses: track_steps
SELECT event_date AS date, earlier.region AS from_region, region AS to_region, count(*) AS crossings,
       count(DISTINCT icao24) AS aircraft
FROM track_steps
WHERE step_seconds <= 900 AND region <> earlier.region
GROUP BY ALL
