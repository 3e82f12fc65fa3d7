-- uses: facts, catchment_positions
SELECT f.*
FROM facts f
ANTI JOIN (SELECT * FROM catchment_positions WHERE distance_km < 50) USING (latitude, longitude)
WHERE baro_altitude > 0 AND baro_altitude < 500 AND NOT on_ground AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
