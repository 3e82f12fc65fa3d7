-- uses: airport_traffic_hourly
SELECT CAST(row_number() OVER (ORDER BY sum(unique_aircraft) DESC, airport_iata) AS INTEGER) AS rank_no,
       airport_iata, airport_name, CAST(sum(unique_aircraft) AS BIGINT) AS aircraft_hours
FROM airport_traffic_hourly
WHERE hour >= TIMESTAMP '2024-02-01 06:00:00'
GROUP BY airport_iata, airport_name
QUALIFY rank_no <= 15
