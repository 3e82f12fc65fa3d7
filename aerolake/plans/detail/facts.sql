-- uses: enriched_reports
SELECT *, count(*) OVER (PARTITION BY icao24, time_position) AS copies
FROM enriched_reports
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY ingestion_ts DESC NULLS LAST, seq DESC) = 1
