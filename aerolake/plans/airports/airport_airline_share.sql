-- uses: near_facts
SELECT airport_iata,
       CAST(row_number() OVER (PARTITION BY airport_iata ORDER BY aircraft DESC, airline_code) AS INTEGER) AS rank_no,
       airline_code, airline_name, aircraft, aircraft / sum(aircraft) OVER (PARTITION BY airport_iata) AS share
FROM (SELECT airport_iata, airline_code, count(DISTINCT icao24) AS aircraft FROM near_facts GROUP BY ALL)
LEFT JOIN airlines ON icao_code = airline_code
WHERE airline_code <> ''
QUALIFY rank_no <= 3
