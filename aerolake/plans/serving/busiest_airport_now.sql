-- uses: airport_traffic_hourly
SELECT airport_iata, airport_name, hour, unique_aircraft
FROM airport_traffic_hourly
WHERE hour < TIMESTAMP '2024-02-01 12:00:00'
ORDER BY hour DESC, unique_aircraft DESC, airport_iata
LIMIT 1
