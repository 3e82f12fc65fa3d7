-- uses: enriched_reports
SELECT date_trunc('hour', ingestion_ts) AS ingestion_hour,
       count(*) AS row_count,
       count(*) FILTER (NOT regexp_full_match(icao24, '[0-9a-f]{6}')) AS bad_address,
       count(*) FILTER (time_position IS NULL) AS no_time,
       count(*) FILTER (time_position IS NOT NULL AND event_time IS NULL) AS bad_time,
       count(*) FILTER (event_time > ingestion_ts) AS future_time,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_position,
       count(*) FILTER (baro_altitude IS NULL) AS no_altitude,
       count(*) FILTER (velocity IS NULL) AS no_velocity,
       count(*) FILTER (callsign IS NULL OR regexp_full_match(callsign, '[\t-\r\x{85}\p{Z}]*')) AS no_callsign,
       count(*) FILTER (airline_code = '') AS no_airline
FROM enriched_reports
GROUP BY 1
