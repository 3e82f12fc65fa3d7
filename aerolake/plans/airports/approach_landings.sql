-- uses: approach_legs
SELECT icao24, leg, make_timestamp(1000000 * second) AS landed_at, iata AS airport_iata,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) AS km
FROM approach_legs p JOIN airports a ON p.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
WHERE on_ground AND follows_flight AND km <= 50
QUALIFY row_number() OVER (PARTITION BY icao24, leg ORDER BY km, iata) = 1
