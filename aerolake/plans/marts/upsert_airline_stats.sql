-- uses: facts
SELECT airline_code, CAST(run_at AS DATE) AS date, count(DISTINCT icao24) AS flight_count,
       round_even(coalesce(avg(baro_altitude), 0) * 10, 0) / 10 AS avg_altitude,
       round_even(coalesce(avg(velocity), 0) * 10, 0) / 10 AS avg_speed,
       run_at AS updated_at
FROM facts
JOIN generate_series(TIMESTAMP '2024-01-30 11:55:00', TIMESTAMP '2024-02-01 11:55:00', INTERVAL 12 HOUR) runs (run_at)
  ON ingestion_ts <= run_at AND event_date >= CAST(run_at AS DATE)
WHERE airline_code <> ''
GROUP BY airline_code, run_at
QUALIFY row_number() OVER (PARTITION BY airline_code, CAST(run_at AS DATE) ORDER BY run_at DESC) = 1
