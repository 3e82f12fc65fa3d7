-- uses: facts_by_run
WITH positions AS (
    SELECT run_at, region FROM facts_by_run
    WHERE run_at BETWEEN TIMESTAMP '2024-02-01 11:00:00' AND TIMESTAMP '2024-02-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY run_at, icao24 ORDER BY time_position DESC NULLS LAST) = 1
), last_counts AS (
    SELECT region, count(*) AS aircraft_count, run_at AS snapshot_time FROM positions GROUP BY region, run_at
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY run_at DESC) = 1
)
SELECT *, CAST(row_number() OVER (ORDER BY aircraft_count DESC, region) AS INTEGER) AS rank_no FROM last_counts
