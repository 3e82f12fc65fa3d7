-- Each message with its JSON document m, which is null if the value is not well formed.
SELECT msg_offset, msg_key, msg_value, make_timestamp(epoch_us(sent_at)) AS sent_at,
       TRY_CAST(msg_value AS JSON) AS m,
       m ->> 'ingestion_ts' AS polled,
       CASE WHEN regexp_full_match(polled, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN TRY_CAST(polled AS TIMESTAMP)
            WHEN regexp_full_match(polled, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(TRY_CAST(polled AS TIMESTAMPTZ))) END AS ingestion_ts
FROM state_messages
