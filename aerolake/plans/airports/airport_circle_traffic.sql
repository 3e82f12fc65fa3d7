-- uses: track_points, catchment_positions
SELECT airport_iata, event_date AS date, count(DISTINCT icao24) AS circle_aircraft,
       count(DISTINCT icao24) FILTER (boxed) AS boxed_aircraft, circle_aircraft - boxed_aircraft AS missed_aircraft
FROM track_points JOIN catchment_positions USING (latitude, longitude)
GROUP BY airport_iata, event_date
