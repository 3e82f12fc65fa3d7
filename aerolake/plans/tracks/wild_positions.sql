-- uses: track_steps
WITH triples AS (
    SELECT *, lead(struct_pack(time_position, latitude, longitude, step_km, jumped))
                  OVER (PARTITION BY icao24 ORDER BY time_position) AS later
    FROM track_steps
)
SELECT icao24, time_position, latitude, longitude, seq, least(step_km, later.step_km) AS error_km
FROM triples
WHERE jumped AND later.jumped AND icao24 <> '000000'
  AND 2 = (SELECT count(*) FROM track_steps s
           WHERE s.icao24 = triples.icao24 AND s.jumped AND s.time_position >= triples.earlier.time_position - 900
             AND s.earlier.time_position <= triples.later.time_position + 900)
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(later.latitude - earlier.latitude) / 2), 2)
      + cos(radians(earlier.latitude)) * cos(radians(later.latitude))
        * pow(sin(radians(later.longitude - earlier.longitude) / 2), 2))))
      <= greatest(10, (later.time_position - earlier.time_position) / 2)
