-- uses: enriched_reports
SELECT last_before, first_after, (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds,
       date_diff('minute', time_bucket(INTERVAL 5 MINUTE, last_before),
                 time_bucket(INTERVAL 5 MINUTE, first_after - INTERVAL 1 MICROSECOND)) // 5 AS idle_runs
FROM (
    SELECT lag(ingestion_ts) OVER (ORDER BY ingestion_ts) AS last_before, ingestion_ts AS first_after
    FROM enriched_reports
    WHERE ingestion_ts IS NOT NULL
)
WHERE first_after > last_before + INTERVAL 300 SECOND
