-- uses: airline_stats_daily
SELECT airline_code, airline_name, avg_speed, max(avg_speed) OVER () - avg_speed AS speed_gap,
       CAST(rank() OVER (ORDER BY avg_speed DESC) AS INTEGER) AS rank_no
FROM airline_stats_daily JOIN airlines ON icao_code = airline_code
