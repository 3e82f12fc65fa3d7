-- uses: enriched_reports, catchment_positions
SELECT airport_iata, airport_name, event_hour AS hour, count(DISTINCT icao24) AS unique_aircraft
FROM enriched_reports JOIN catchment_positions USING (latitude, longitude)
WHERE boxed AND event_time IS NOT NULL
GROUP BY ALL
