-- uses: catchment_positions
SELECT latitude, longitude, airport_iata
FROM catchment_positions
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, airport_iata) = 1
