-- uses: enriched_reports
SELECT window_end, region, count(*) AS aircraft_count
FROM (
    SELECT region, time_bucket(INTERVAL 5 MINUTE, ingestion_ts) + step * INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM enriched_reports WHERE ingestion_ts IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY window_end, icao24 ORDER BY time_position DESC NULLS LAST, ingestion_ts DESC, seq DESC
    ) = 1
)
GROUP BY ALL
