-- uses: parsed_messages
SELECT msg_offset, msg_key, msg_value,
       CASE WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(msg_value) THEN 'malformed'
            WHEN json_type(m) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(m ->> 'icao24', '') = '' THEN 'no_icao24'
            WHEN (m ->> 'time_position') IS NOT NULL AND TRY_CAST(m ->> 'time_position' AS DOUBLE) IS NULL
                THEN 'bad_time_position'
            WHEN ingestion_ts IS NULL THEN 'bad_ingestion_ts' END AS reason,
       reason IN ('empty', 'malformed', 'not_object') AS dropped
FROM parsed_messages
WHERE reason IS NOT NULL
