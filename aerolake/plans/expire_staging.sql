-- uses: enriched_reports
WITH judged AS (
    SELECT icao24, date_trunc('hour', ingestion_ts) AS ingestion_hour,
           coalesce(ingestion_hour + INTERVAL 49 HOUR <= TIMESTAMP '2024-02-01 12:00:00', false) AS due,
           EXISTS (
               SELECT 1 FROM stored_facts s WHERE s.icao24 = r.icao24 AND s.time_position IS NOT DISTINCT FROM r.time_position
           ) AS stored
    FROM enriched_reports r
)
SELECT ingestion_hour, due, count(*) AS rows_before, count(*) FILTER (due AND stored) AS rows_removed,
       rows_before - rows_removed AS rows_after, count(DISTINCT icao24) FILTER (NOT (due AND stored)) AS aircraft
FROM judged
GROUP BY ingestion_hour, due
