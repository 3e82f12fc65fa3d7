-- uses: snapshot_vectors
SELECT snapshot_id, CAST(place - 1 AS INTEGER) AS vector_index,
       v ->> 0 AS icao24,
       regexp_replace(v ->> 1, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS callsign,
       v ->> 2 AS origin_country,
       TRY_CAST(trunc(TRY_CAST(v ->> 3 AS DOUBLE)) AS BIGINT) AS time_position,
       TRY_CAST(trunc(TRY_CAST(v ->> 4 AS DOUBLE)) AS BIGINT) AS last_contact,
       TRY_CAST(v ->> 5 AS DOUBLE) AS longitude,
       TRY_CAST(v ->> 6 AS DOUBLE) AS latitude,
       TRY_CAST(v ->> 7 AS DOUBLE) AS baro_altitude,
       coalesce(TRY_CAST(v ->> 8 AS BOOLEAN), false) AS on_ground,
       TRY_CAST(v ->> 9 AS DOUBLE) AS velocity,
       TRY_CAST(v ->> 10 AS DOUBLE) AS true_track,
       TRY_CAST(v ->> 11 AS DOUBLE) AS vertical_rate,
       TRY_CAST(v ->> 13 AS DOUBLE) AS geo_altitude,
       v ->> 14 AS squawk,
       TRY_CAST(v ->> 15 AS BOOLEAN) AS spi,
       TRY_CAST(trunc(TRY_CAST(v ->> 16 AS DOUBLE)) AS INTEGER) AS position_source,
       fetched_at AS ingestion_ts
FROM (
    SELECT snapshot_id, fetched_at, unnest(state_vectors) AS v, generate_subscripts(state_vectors, 1) AS place
    FROM snapshot_vectors
)
