-- uses: latest_attributes
-- What the detail stream leaves per aircraft, except for the number of versions, which depends on the batches.
SELECT icao24, fact_rows, CAST(1 AS BIGINT) AS open_versions, callsign, origin_country, airline_code
FROM latest_attributes JOIN (SELECT icao24, count(*) AS fact_rows FROM facts GROUP BY icao24) USING (icao24)
