-- uses: near_facts
SELECT airport_iata, airport_name, event_hour AS hour, count(DISTINCT icao24) AS unique_aircraft,
       TIMESTAMP '2024-02-01 12:00:00' AS updated_at
FROM near_facts
WHERE event_time IS NOT NULL
GROUP BY ALL
