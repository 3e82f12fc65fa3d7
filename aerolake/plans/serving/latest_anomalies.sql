-- uses: anomalies_of_all_runs
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, anomaly_type, icao24) AS INTEGER) AS rank_no,
       * REPLACE (round_even(latitude * 100, 0) / 100 AS latitude, round_even(longitude * 100, 0) / 100 AS longitude)
FROM anomalies_of_all_runs
WHERE detected_at >= TIMESTAMP '2024-01-31 12:00:00'
QUALIFY rank_no <= 50
