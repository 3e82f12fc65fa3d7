-- uses: enriched_reports
SELECT date_trunc('hour', arrival) AS ingestion_hour, count(*) AS positions, count(*) FILTER (delay > 900) AS late_positions,
       max(delay) AS max_lag,
       quantile_cont(CAST(delay AS DOUBLE), 0.5) AS p50_lag, quantile_cont(CAST(delay AS DOUBLE), 0.95) AS p95_lag
FROM (
    SELECT min(ingestion_ts) AS arrival, epoch_us(date_trunc('second', arrival)) // 1000000 - time_position AS delay
    FROM enriched_reports
    WHERE event_time IS NOT NULL AND ingestion_ts IS NOT NULL
    GROUP BY icao24, time_position
)
GROUP BY 1
