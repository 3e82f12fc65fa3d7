-- uses: enriched_reports
SELECT airline_code, event_date AS date, count(*) AS reports, count(DISTINCT icao24) AS flight_count,
       round_even(coalesce(avg(baro_altitude), 0) * 10, 0) / 10 AS avg_altitude,
       round_even(coalesce(avg(velocity), 0) * 10, 0) / 10 AS avg_speed,
       CAST(count(DISTINCT region) AS INTEGER) AS countries
FROM (SELECT DISTINCT * FROM enriched_reports)
WHERE event_time IS NOT NULL AND airline_code <> ''
GROUP BY airline_code, event_date
