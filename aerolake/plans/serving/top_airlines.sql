-- uses: airline_stats_daily
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, airline_code) AS INTEGER) AS rank_no,
       airline_code, flight_count, round_even(avg_altitude, 0) AS avg_altitude, round_even(avg_speed, 0) AS avg_speed,
       countries
FROM airline_stats_daily
QUALIFY rank_no <= 20
