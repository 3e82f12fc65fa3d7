-- uses: flights_current, airport_traffic_hourly, airline_stats_daily, region_traffic_current, flight_anomalies
SELECT table_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS total, updated_at
FROM (
    SELECT 'mart_flights_current', count(*), count(*) FILTER (origin_country <> ''), max(updated_at) FROM flights_current
    UNION ALL
    SELECT 'mart_airport_traffic_hourly', count(*), sum(unique_aircraft), max(updated_at) FROM airport_traffic_hourly
    UNION ALL
    SELECT 'mart_airline_stats_daily', count(*), sum(flight_count), max(updated_at) FROM airline_stats_daily
    UNION ALL
    SELECT 'mart_region_traffic_current', count(*), sum(aircraft_count), max(updated_at) FROM region_traffic_current
    UNION ALL
    SELECT 'mart_flight_anomalies', count(*), count(*) FILTER (anomaly_type = 'low_altitude'), max(updated_at)
    FROM flight_anomalies
) marts (table_name, row_count, total, updated_at)
