-- uses: current_positions
WITH airborne AS (
    SELECT * FROM current_positions
    WHERE NOT on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL AND baro_altitude IS NOT NULL
), pairs AS (
    SELECT p.icao24, a.icao24 AS other,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2))))
             AS km
    FROM airborne p JOIN airborne a ON p.icao24 <> a.icao24 AND abs(p.baro_altitude - a.baro_altitude) <= 300
    WHERE km <= 10
)
SELECT icao24, count(other) AS neighbours, first(other ORDER BY km, other) AS nearest_icao24, min(km) AS nearest_km
FROM airborne LEFT JOIN pairs USING (icao24)
GROUP BY icao24
