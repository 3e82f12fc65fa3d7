-- uses: enriched_reports
SELECT *, time_bucket(INTERVAL 5 MINUTE, ingestion_ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS run_at
FROM enriched_reports
WHERE ingestion_ts IS NOT NULL
