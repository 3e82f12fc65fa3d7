-- uses: region_ranking
SELECT CAST(coalesce(sum(aircraft_count), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(aircraft_count) FILTER (snapshot_time = TIMESTAMP '2024-02-01 12:00:00'), 0) AS BIGINT)
           AS fresh_total
FROM region_ranking
