-- uses: track_points, positions_at_airports
SELECT icao24, lag(airport_iata) OVER stops AS origin_iata, airport_iata AS destination_iata,
       lag(time_position) OVER stops AS departed, time_position AS arrived
FROM track_points JOIN positions_at_airports USING (latitude, longitude)
WHERE on_ground
WINDOW stops AS (PARTITION BY icao24 ORDER BY time_position)
QUALIFY origin_iata <> destination_iata AND arrived - departed BETWEEN 600 AND 86400
