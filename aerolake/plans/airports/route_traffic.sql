-- uses: trips
SELECT origin_iata, destination_iata, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
       median(CAST(arrived - departed AS DOUBLE)) AS median_seconds
FROM trips
GROUP BY ALL
