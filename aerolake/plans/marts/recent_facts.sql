-- uses: facts
SELECT *, TIMESTAMP '2024-02-01 12:00:00' AS run_at FROM facts WHERE ingestion_ts >= TIMESTAMP '2024-02-01 11:45:00'
