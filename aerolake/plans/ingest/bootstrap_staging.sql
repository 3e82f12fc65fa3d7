-- uses: decoded_reports
SELECT *, strftime(ingestion_ts, 'year=%Y/month=%m/day=%d/hour=%H') AS staging_folder FROM decoded_reports
