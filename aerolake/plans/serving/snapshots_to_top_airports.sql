-- uses: decoded_reports
WITH latest AS (
    SELECT * FROM decoded_reports
    WHERE icao24 IS NOT NULL AND time_position BETWEEN epoch(TIMESTAMP '2024-02-01 06:00:00') AND 9223372036
    QUALIFY row_number() OVER (
        PARTITION BY icao24, time_position ORDER BY ingestion_ts DESC, snapshot_id DESC, vector_index DESC
    ) = 1
), sums AS (
    SELECT a.iata AS airport_iata, a.name AS airport_name, count(DISTINCT (icao24, time_position // 3600)) AS aircraft_hours
    FROM latest p JOIN airports a ON abs(p.latitude - a.latitude) <= 0.5 AND abs(p.longitude - a.longitude) <= 0.5
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) <= 50
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY aircraft_hours DESC, airport_iata) AS INTEGER) AS rank_no, *
FROM sums
QUALIFY rank_no <= 15
