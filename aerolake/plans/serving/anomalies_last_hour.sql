-- uses: anomalies_of_all_runs
SELECT * FROM anomalies_of_all_runs WHERE detected_at >= TIMESTAMP '2024-02-01 11:00:00'
