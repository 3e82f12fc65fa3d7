-- uses: enriched_reports
-- What incremental_airport_mart returns, but for updated_at.
WITH arrived AS (
    SELECT icao24, time_position, latitude, longitude,
           CASE WHEN ingestion_ts <= TIMESTAMP '2024-02-01 00:00:00' THEN TIMESTAMP '2024-02-01 00:00:00'
                WHEN ingestion_ts <= TIMESTAMP '2024-02-01 11:30:00' THEN TIMESTAMP '2024-02-01 11:30:00'
                ELSE TIMESTAMP '2024-02-01 12:05:00' END AS run_at
    FROM enriched_reports ANTI JOIN stored_facts USING (icao24, time_position)
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY run_at, ingestion_ts DESC NULLS LAST, seq DESC) = 1
    UNION ALL
    SELECT icao24, time_position, latitude, longitude, TIMESTAMP '2024-02-01 00:00:00' FROM stored_facts
), visitors AS (
    SELECT iata, name, date_trunc('hour', make_timestamp(1000000 * time_position)) AS hour, icao24, min(run_at) AS run_at
    FROM arrived f JOIN airports a
      ON f.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5 AND f.longitude BETWEEN a.longitude - 0.5 AND a.longitude + 0.5
    WHERE time_position BETWEEN -9223372036 AND 9223372036
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - f.latitude) / 2), 2)
          + cos(radians(f.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - f.longitude) / 2), 2)))) <= 50
    GROUP BY ALL
)
SELECT iata AS airport_iata, name AS airport_name, hour, count(*) AS unique_aircraft, max(run_at) AS changed_at,
       count(*) AS full_count
FROM visitors
GROUP BY ALL
