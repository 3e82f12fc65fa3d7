-- uses: near_facts
SELECT seq, airport_iata, icao24, time_position, distance_km FROM near_facts
