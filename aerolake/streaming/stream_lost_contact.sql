-- uses: enriched_reports
WITH polls AS (
    SELECT icao24, ingestion_ts, count(*) AS reports,
           ingestion_ts > lag(ingestion_ts) OVER (PARTITION BY icao24 ORDER BY ingestion_ts) + INTERVAL 15 MINUTE AS opens
    FROM enriched_reports
    WHERE ingestion_ts IS NOT NULL
    GROUP BY icao24, ingestion_ts
)
SELECT icao24, min(ingestion_ts) AS first_heard, max(ingestion_ts) AS last_heard, CAST(sum(reports) AS BIGINT) AS reports,
       max(ingestion_ts) + INTERVAL 15 MINUTE < (SELECT max(ingestion_ts) FROM polls) AS lost
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY ingestion_ts) AS period FROM polls)
GROUP BY icao24, period
