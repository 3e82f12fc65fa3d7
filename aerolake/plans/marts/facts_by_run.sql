-- uses: facts
-- Each fact once for every five-minute run that sees it.
SELECT f.*, time_bucket(INTERVAL 5 MINUTE, ingestion_ts) + step * INTERVAL 5 MINUTE AS run_at
FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM facts) f
WHERE ingestion_ts BETWEEN run_at - INTERVAL 15 MINUTE AND run_at
