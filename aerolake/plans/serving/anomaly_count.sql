-- uses: anomalies_last_hour
SELECT count(*) AS anomalies FROM anomalies_last_hour
