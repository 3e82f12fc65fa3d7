-- Each snapshot with its status and, if that is ok, its state vectors.
WITH parsed AS (
    SELECT snapshot_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, TRY_CAST(body AS JSON) AS document,
           json_type(document, '$.states') AS kind, json_extract(document, '$.states[*]') AS items
    FROM feed_snapshots
)
SELECT snapshot_id, fetched_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN kind IS NULL OR kind = 'NULL' OR (kind = 'ARRAY' AND len(items) = 0) THEN 'no_states'
            WHEN kind = 'ARRAY' AND list_bool_and([json_type(item) = 'ARRAY' FOR item IN items]) THEN 'ok'
            ELSE 'unreadable' END AS status,
       CASE WHEN status = 'ok' THEN items ELSE [] END AS state_vectors
FROM parsed
