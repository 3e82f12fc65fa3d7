-- uses: airport_traffic_hourly
SELECT hour, CAST(sum(unique_aircraft) AS BIGINT) AS aircraft, CAST(row_number() OVER (ORDER BY hour) AS INTEGER) AS rank_no
FROM airport_traffic_hourly
GROUP BY hour
