-- uses: facts
SELECT airline_code, DATE '2024-02-01' AS date, count(DISTINCT icao24) AS flight_count,
       round_even(coalesce(avg(baro_altitude), 0) * 10, 0) / 10 AS avg_altitude,
       round_even(coalesce(avg(velocity), 0) * 10, 0) / 10 AS avg_speed,
       CAST(count(DISTINCT region) AS INTEGER) AS countries,
       TIMESTAMP '2024-02-01 12:00:00' AS updated_at
FROM facts
WHERE event_date >= DATE '2024-02-01' AND airline_code <> ''
GROUP BY airline_code
