-- uses: enriched_reports, catchment_positions
WITH timely AS (
    SELECT * FROM enriched_reports
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND (event_time <= ingestion_ts + INTERVAL 1 MINUTE AND ingestion_ts < event_hour + INTERVAL 75 MINUTE
           OR ingestion_ts IS NULL)
)
SELECT airport_iata, airport_name, event_hour AS hour, count(DISTINCT icao24) AS unique_aircraft
FROM timely JOIN catchment_positions USING (latitude, longitude)
WHERE boxed AND event_hour + INTERVAL 76 MINUTE <= (SELECT max(event_time) FROM timely WHERE ingestion_ts IS NOT NULL)
GROUP BY ALL
