-- uses: reports_by_first_run
WITH heard AS (
    SELECT icao24, run_at, bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS located
    FROM reports_by_first_run
    GROUP BY ALL
), placed AS (
    SELECT h.*, r.region, r.ingestion_ts
    FROM heard h LEFT JOIN (SELECT * FROM reports_by_first_run WHERE latitude IS NOT NULL AND longitude IS NOT NULL) r
      ON r.icao24 = h.icao24 AND r.ingestion_ts <= h.run_at
    QUALIFY row_number() OVER (PARTITION BY h.icao24, h.run_at ORDER BY ingestion_ts DESC, seq DESC) = 1
)
SELECT run_at, region, count(*) AS aircraft, count(*) FILTER (NOT located) AS unlocated,
       min(ingestion_ts) AS oldest_fix, region IS NOT NULL AND unlocated >= 3 AND 2 * unlocated > aircraft AS blackout
FROM placed
GROUP BY run_at, region
