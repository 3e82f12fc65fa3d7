-- uses: airport_traffic_hourly
WITH series AS (
    SELECT airport_iata, hour, coalesce(unique_aircraft, 0) AS unique_aircraft
    FROM (
        SELECT iata AS airport_iata,
               unnest(range(TIMESTAMP '2024-01-30 00:00:00', TIMESTAMP '2024-02-01 12:00:00', INTERVAL 1 HOUR)) AS hour
        FROM airports
    ) LEFT JOIN airport_traffic_hourly USING (airport_iata, hour)
)
SELECT *, CAST(sum(unique_aircraft) OVER (hours ROWS 5 PRECEDING) AS BIGINT) AS last_six_hours,
       unique_aircraft - lag(unique_aircraft, 24) OVER hours AS day_change
FROM series
WINDOW hours AS (PARTITION BY airport_iata ORDER BY hour)
