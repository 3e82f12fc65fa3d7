-- uses: top_airlines
SELECT rank_no, airline_code, airline_name, flight_count
FROM top_airlines LEFT JOIN airlines ON icao_code = airline_code
WHERE rank_no <= 5
