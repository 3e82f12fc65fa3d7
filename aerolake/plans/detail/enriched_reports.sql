-- Every staged row with its derived columns. All timestamps in these definitions are zoneless UTC.
SELECT s.* REPLACE (make_timestamp(epoch_us(s.ingestion_ts)) AS ingestion_ts),
       coalesce(upper(regexp_extract(callsign, '^[\t-\r\x{85}\p{Z}]*(\p{L}{3})', 1)), '') AS airline_code,
       coalesce((SELECT arg_min(region, priority) FROM region_boxes
                 WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max), 'Other') AS region,
       make_timestamp(1000000 * CASE WHEN time_position BETWEEN -9223372036 AND 9223372036 THEN time_position END)
           AS event_time,
       date_trunc('hour', event_time) AS event_hour,
       CAST(event_time AS DATE) AS event_date
FROM flight_states s
