-- uses: parsed_messages
SELECT msg_offset,
       m ->> 'icao24' AS icao24,
       m ->> 'callsign' AS callsign,
       m ->> 'origin_country' AS origin_country,
       TRY_CAST(trunc(TRY_CAST(m ->> 'time_position' AS DOUBLE)) AS BIGINT) AS time_position,
       TRY_CAST(trunc(TRY_CAST(m ->> 'last_contact' AS DOUBLE)) AS BIGINT) AS last_contact,
       TRY_CAST(m ->> 'longitude' AS DOUBLE) AS longitude,
       TRY_CAST(m ->> 'latitude' AS DOUBLE) AS latitude,
       TRY_CAST(m ->> 'baro_altitude' AS DOUBLE) AS baro_altitude,
       TRY_CAST(m ->> 'on_ground' AS BOOLEAN) AS on_ground,
       TRY_CAST(m ->> 'velocity' AS DOUBLE) AS velocity,
       TRY_CAST(m ->> 'true_track' AS DOUBLE) AS true_track,
       TRY_CAST(m ->> 'vertical_rate' AS DOUBLE) AS vertical_rate,
       TRY_CAST(m ->> 'geo_altitude' AS DOUBLE) AS geo_altitude,
       m ->> 'squawk' AS squawk,
       TRY_CAST(m ->> 'spi' AS BOOLEAN) AS spi,
       TRY_CAST(trunc(TRY_CAST(m ->> 'position_source' AS DOUBLE)) AS INTEGER) AS position_source,
       ingestion_ts,
       strftime(coalesce(ingestion_ts, sent_at), 'year=%Y/month=%m/day=%d/hour=%H') AS staging_folder
FROM parsed_messages
WHERE json_type(m) = 'OBJECT'
