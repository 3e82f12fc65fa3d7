-- uses: airline_stats_daily
SELECT icao_code AS airline_code, airline_name, s.airline_code IS NOT NULL AS has_data, avg_altitude
FROM airlines LEFT JOIN airline_stats_daily s ON icao_code = s.airline_code
