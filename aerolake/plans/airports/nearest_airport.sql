-- uses: facts
WITH nearest AS (
    SELECT seq, min({
        'km': 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))),
        'iata': iata
    }) AS best
    FROM facts p JOIN airports a ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    GROUP BY seq
)
SELECT seq, icao24, time_position, best.iata AS airport_iata, best.km AS distance_km
FROM facts LEFT JOIN nearest USING (seq)
