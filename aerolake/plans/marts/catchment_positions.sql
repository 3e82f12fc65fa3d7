-- Every reported position with each airport at most 50 km away. A degree of latitude is always farther than that.
SELECT p.latitude, p.longitude, a.iata AS airport_iata, a.name AS airport_name,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2))))
           AS distance_km,
       abs(p.latitude - a.latitude) <= 0.5 AND abs(p.longitude - a.longitude) <= 0.5 AS boxed
FROM (SELECT DISTINCT latitude, longitude FROM flight_states WHERE longitude IS NOT NULL) p
JOIN airports a ON p.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
WHERE distance_km <= 50
