-- uses: enriched_reports, catchment_positions
SELECT airport_iata, event_date AS date, count(DISTINCT event_hour) AS active_hours, count(DISTINCT icao24) AS aircraft
FROM enriched_reports JOIN catchment_positions USING (latitude, longitude)
WHERE boxed AND event_time IS NOT NULL
GROUP BY airport_iata, ROLLUP (event_date)
