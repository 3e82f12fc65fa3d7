SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from, make_timestamp(epoch_us(valid_to)) AS valid_to),
       coalesce(upper(regexp_extract(callsign, '^[\t-\r\x{85}\p{Z}]*(\p{L}{3})', 1)), '') AS airline_code
FROM aircraft_dim
