SELECT field, value, count(*) AS estimated_rows, (SELECT count(*) FROM flight_states) AS total_rows
FROM (
    SELECT unnest(['icao24', 'callsign', 'origin_country']) AS field, unnest([icao24, callsign, origin_country]) AS value
    FROM flight_states
)
WHERE value IS NOT NULL
GROUP BY field, value
HAVING count(*) * 500 >= (SELECT count(*) FROM flight_states)
