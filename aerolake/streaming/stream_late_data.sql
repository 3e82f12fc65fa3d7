-- uses: enriched_reports, catchment_positions
SELECT airport_iata, hour, count(*) AS unique_aircraft,
       count(*) FILTER (arrival > hour + INTERVAL 65 MINUTE) AS late_aircraft, max(arrival) AS settled_at
FROM (
    SELECT airport_iata, event_hour AS hour, icao24, min(ingestion_ts) AS arrival
    FROM enriched_reports JOIN catchment_positions USING (latitude, longitude)
    WHERE boxed AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY airport_iata, hour
