-- uses: hourly_traffic, total_aircraft, anomaly_count, top_airports, region_ranking, top_airlines, latest_anomalies
SELECT panel, row_count, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM (
    SELECT 'hourly_traffic', count(*), sum(aircraft) FROM hourly_traffic
    UNION ALL SELECT 'total_aircraft', count(*), sum(total) FROM total_aircraft
    UNION ALL SELECT 'anomaly_count', count(*), sum(anomalies) FROM anomaly_count
    UNION ALL SELECT 'top_airports', count(*), sum(aircraft_hours) FROM top_airports
    UNION ALL SELECT 'region_ranking', count(*), sum(aircraft_count) FROM region_ranking
    UNION ALL SELECT 'top_airlines', count(*), sum(flight_count) FROM top_airlines
    UNION ALL SELECT 'latest_anomalies', count(*), count(DISTINCT icao24) FROM latest_anomalies
) panels (panel, row_count, total)
